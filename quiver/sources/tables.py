"""Access to a folder of collection tables stored as Parquet.

A *table folder* holds one Parquet dataset per table, named
``<folder>/<table>.parquet``: the insert log, delete log, landed JSON lines,
a migrated copy, declared field specs and search requests.  Reads are lazy;
Spark prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INSERT_LOG = "insert_log"
DELETE_LOG = "delete_log"
INGEST_LINES = "ingest_lines"
TARGET_LOG = "target_log"
FIELD_SPECS = "field_specs"
PROBES = "probes"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazy readers for the tables of one folder.

    ``options`` are passed to every read, for storage settings such as
    ``fs.s3a.endpoint`` or credentials providers on object stores.
    """

    def __init__(self, spark: SparkSession, folder: str, options: dict | None = None):
        self.spark = spark
        self.folder = folder
        self.options = dict(options or {})

    def read(self, name: str) -> DataFrame:
        return self.spark.read.options(**self.options).parquet(table_path(self.folder, name))

    @property
    def insert_log(self) -> DataFrame:
        return self.read(INSERT_LOG)

    @property
    def delete_log(self) -> DataFrame:
        return self.read(DELETE_LOG)

    @property
    def ingest_lines(self) -> DataFrame:
        return self.read(INGEST_LINES)

    @property
    def target_log(self) -> DataFrame:
        return self.read(TARGET_LOG)

    @property
    def field_specs(self) -> DataFrame:
        return self.read(FIELD_SPECS)

    @property
    def probes(self) -> DataFrame:
        return self.read(PROBES)
