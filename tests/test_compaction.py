"""Compacted logs and fields added to a copy, against plain Python."""

from collections import Counter

import pytest

from plain_tables import current, plain, rows_of
from quiver.operators.snapshot import live_snapshot
from quiver.plans import migration_jobs as M
from quiver.plans.common import tables
from quiver.schema import FieldSpec
from quiver.session import work_dir
from quiver.sinks import added_fields
from quiver.sinks import collection as C
from table_folders import data_dir

HORIZON = 465985496678400000


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def counted(rows, columns):
    return Counter(tuple(plain(r[c]) for c in columns) for r in rows)


def needed(inserts, deletes, columns):
    """Distinct rows that a reading from the horizon on can show."""
    newest = {}
    for r in inserts:
        if r["timestamp"] <= HORIZON:
            newest[r["pk"]] = max(r["timestamp"], newest.get(r["pk"], 0))

    def removed(r):
        return any(d["pk"] == r["pk"] and r["timestamp"] < d["timestamp"] <= HORIZON
                   and d["partition_id"] in (None, r["partition_id"]) for d in deletes)
    alive = {r["pk"] for r in inserts if r["timestamp"] == newest.get(r["pk"]) and not removed(r)}
    return Counter(set(counted((r for r in inserts if r["timestamp"] > HORIZON or (
        r["pk"] in alive and r["timestamp"] == newest[r["pk"]])), columns)))


def test_compacted_logs(spark, folder):
    inserts, deletes = rows_of(folder, "insert_log"), rows_of(folder, "delete_log")
    columns = [c for c in inserts[0] if c != "segment_id"]
    root = work_dir(spark, "compacted")
    got = M.compact_collection(spark, folder, root, segment_rows=50).collect()
    assert counted(got, columns) == needed(inserts, deletes, columns)

    sizes, partitions = Counter(r.segment_id for r in got), Counter(r.partition_id for r in got)
    assert max(sizes.values()) <= 50
    held = Counter(p for p, _ in {(r.partition_id, r.segment_id) for r in got})
    assert held == {p: -(-n // 50) for p, n in partitions.items()} and held.total() == len(sizes)
    kept = C.read_deletes(spark, root)
    assert kept.count() == sum(d["timestamp"] > HORIZON for d in deletes)

    t = tables(spark, folder)
    for version in (HORIZON, HORIZON + (10 ** 9 << 18), None):
        before = live_snapshot(t.insert_log.drop("segment_id"), t.delete_log, version).rows
        after = live_snapshot(C.read_inserts(spark, root).drop("segment_id"), kept, version).rows
        assert counted(before.collect(), columns) == counted(after.collect(), columns)


def test_added_fields(spark, folder):
    copy, source = rows_of(folder, "target_log"), current(folder)[0]
    root = work_dir(spark, "extended")
    C.create_collection(spark, root, M.schema_of(tables(spark, folder), M.MIGRATED))
    C.append(spark, root, tables(spark, folder).target_log, check_limits=False)
    stored = set(spark.read.parquet(f"{root}/inserts").inputFiles())
    got = M.backfill_copy_fields(spark, folder, root)
    none = {"bin_code": None, "terms": None}
    want = [{**r, **{c: source.get(r["pk"], none)[c] for c in none}} for r in copy]
    assert counted(got.collect(), got.columns) == counted(want, got.columns)
    assert set(spark.read.parquet(f"{root}/inserts").inputFiles()) == stored

    fields = added_fields.declared_fields(spark, root).fields
    assert [f.name for f in fields[-2:]] == ["bin_code", "terms"] and all(f.is_nullable for f in fields[-2:])
    assert len({f.field_id for f in fields}) == len(fields)
    with pytest.raises(ValueError, match="declared already"):
        M.added_fields.add_fields(spark, root, [fields[-1]], got.select("pk", "terms"))
    with pytest.raises(ValueError, match="more than one row"):
        twice = spark.createDataFrame([(1, "a"), (1, "b")], "pk long, note string")
        added_fields.add_fields(spark, root, [FieldSpec("note", 999, "VarChar")], twice)
