"""Where the tables that tests read are kept."""

import os


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
