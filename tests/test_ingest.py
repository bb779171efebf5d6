import json
import math

import pyarrow.parquet as pq
import pytest
from quiver.plans import ingest_jobs as ij


def _lines(folder):
    return pq.read_table(f"{folder}/ingest_lines.parquet").to_pylist()


def _same_float(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-7))


def test_loader_is_idempotent(spark, sf001, tmp_path):
    from quiver.sinks import loader
    root = str(tmp_path / "coll")
    first = ij.load_json_lines(spark, sf001, root=root).count()
    t = ij.tables(spark, sf001)
    loader.load_lines(spark, root, t.ingest_lines, ij._limits(t))
    assert loader.loaded_rows(spark, root).count() == first
    rejected = loader.read_quarantine(spark, root).count()
    assert rejected + first == t.ingest_lines.count()
