"""Snapshots, deletes, audits and diffs on small hand-made logs."""

import pytest
from pyspark.sql import functions as F

from quiver.operators import audit, diff, snapshot

INS = ("pk bigint, timestamp bigint, partition_id bigint, segment_id bigint, title string, "
       "score double, terms map<bigint,float>")
DEL = "pk bigint, timestamp bigint, partition_id bigint"


def _ins(spark, rows):
    return spark.createDataFrame(rows, INS)


def _del(spark, rows):
    return spark.createDataFrame(rows, DEL)


@pytest.mark.parametrize("from_files", [False, True])
def test_snapshot_rules(spark, tmp_path, from_files):
    ins = _ins(spark, [
        (1, 10, 0, 1, "a", 1.0, {1: 1.0}), (1, 20, 0, 2, "b", 2.0, {1: 1.0}),    # newer version wins
        (2, 10, 0, 1, "x", float("nan"), None), (2, 10, 0, 1, "x", float("nan"), None),  # verbatim repeat
        (3, 10, 0, 1, "p", 1.0, None), (3, 10, 0, 1, "q", 1.0, None),            # conflict
        (4, 10, 1, 1, "d", 1.0, None),                                           # deleted later
        (5, 10, 1, 1, "e", 1.0, None),                                           # delete at same version
        (6, 10, 1, 1, "f", 1.0, None),                                           # delete of other partition
        (7, 10, 1, 1, "g", 1.0, {2: 1.0, 1: 2.0}), (7, 10, 1, 1, "g", 1.0, {1: 2.0, 2: 1.0}),  # map order
        (8, 10, 0, 1, "h", 1.0, None),                                           # deleted, then re-inserted
        (8, 30, 0, 2, "h2", 1.0, None),
    ])
    dels = _del(spark, [(4, 11, None), (5, 10, None), (6, 11, 0), (8, 20, 0), (99, 5, None)])
    if from_files:
        ins.repartition(3).write.parquet(f"{tmp_path}/inserts")
        ins = spark.read.parquet(f"{tmp_path}/inserts")
    snap = snapshot.live_snapshot(ins, dels)
    live = {r.pk: r for r in snap.rows.collect()}
    assert sorted(live) == [1, 2, 5, 6, 7, 8]
    assert live[1].title == "b" and live[8].title == "h2"
    assert [r.pk for r in snap.conflicts.collect()] == [3]
    asof = {r.pk for r in snapshot.live_snapshot(ins, dels, as_of=15).rows.collect()}
    assert asof == {1, 2, 5, 6, 7, 8}


def test_delete_effects_and_history(spark):
    ins = _ins(spark, [(1, 10, 0, 1, "a", 1.0, None), (1, 20, 0, 1, "b", 1.0, None),
                       (1, 30, 1, 2, "c", 1.0, None), (2, 10, 0, 1, "z", 1.0, None)])
    dels = _del(spark, [(1, 25, None), (1, 25, None), (1, 35, 0), (1, 5, None), (9, 1, None), (2, 11, 0)])
    eff = {(r.pk, r.timestamp, r.partition_id): (r.n_copies, r.removed_versions, r.effect)
           for r in snapshot.delete_effects(ins, dels).collect()}
    assert eff == {(1, 25, None): (2, 2, "removes_versions"), (1, 35, 0): (1, 2, "removes_versions"),
                   (1, 5, None): (1, 0, "no_effect"), (9, 1, None): (1, 0, "unknown_key"),
                   (2, 11, 0): (1, 1, "removes_versions")}
    hist = {r.pk: r for r in snapshot.key_history(ins, dels).collect()}
    assert hist[1].n_rows == 3 and hist[1].n_deletes == 4 and hist[1].is_live  # delete at 35 is partition 0
    assert not hist[2].is_live and hist[2].n_segments == 1


def test_changes_between(spark):
    ins = _ins(spark, [(1, 10, 0, 1, "a", 1.0, None), (1, 30, 0, 1, "b", 1.0, None),
                       (2, 10, 0, 1, "a", 1.0, None), (3, 25, 0, 1, "a", 1.0, None),
                       (4, 10, 0, 1, "a", 1.0, None)])
    dels = _del(spark, [(2, 22, None), (4, 15, None)])
    ch = {r.pk: (r.change, r.version_before, r.version_after)
          for r in snapshot.changes_between(ins, dels, 20, 40).collect()}
    assert ch == {1: ("update", 10, 30), 2: ("delete", 10, 10), 3: ("insert", None, 25)}


def test_audit_partitions_rows(spark):
    ins = _ins(spark, [(1, 1, 0, 1, "a", 1.0, None)] * 3 + [(2, 1, 0, 1, "a", 1.0, None),
                                                          (None, 1, 0, 1, "n", 1.0, None)])
    s = audit.audit_summary(ins).first()
    assert (s.total_rows, s.duplicate_rows, s.unique_rows, s.duplicate_keys, s.null_key_rows) == (5, 3, 1, 1, 1)
    assert audit.duplicate_key_rows(ins).count() == 3
    assert [r.pk for r in audit.unique_key_rows(ins).collect()] == [2]


def test_multiset_diff_laws(spark):
    a = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,)], "pk bigint")
    b = spark.createDataFrame([(1,), (3,), (None,), (None,)], "pk bigint")
    rep = diff.diff_report(a, b)
    s = rep.summary.first()
    assert (s.a_total, s.b_total, s.a_only, s.b_only) == (5, 4, 3, 2)
    assert s.a_total - s.a_only == s.b_total - s.b_only
    assert sorted(r.pk for r in rep.only_a.collect()) == [1, 1, 2]
    assert sorted((r.pk is None, r.pk) for r in rep.only_b.collect()) == [(False, 3), (True, None)]


def test_snapshot_fetches_only_the_columns_asked_for(spark, sf001, capsys):
    rows = snapshot.live_snapshot(spark.read.parquet(f"{sf001}/insert_log.parquet"),
                                  spark.read.parquet(f"{sf001}/delete_log.parquet")).rows
    rows.select("category").explain()
    whole, narrow = capsys.readouterr().out.split("ShuffledHashJoin")[1].split("Exchange", 2)[1:]
    assert "category" in whole and "embedding" not in whole and "Sort" not in whole
    assert "SortAggregate" in narrow


@pytest.mark.parametrize("hot", [1, 1000])
@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_join_with_counted_keys(spark, monkeypatch, hot, how):
    from quiver.operators import skew
    monkeypatch.setattr(skew, "HOT_KEYS", hot)
    held = [1] * 50 + [2, 2, 3, 4, None, None]
    rows = spark.createDataFrame([(k, "same") for k in held], "k long, v string")
    keys = rows.where("k is not null").groupBy("k").agg(F.count("*").alias("n")).where("n > 1")
    out = [tuple(r) for r in skew.join_counted(rows, keys, ["k"], "n", how).collect()]
    count = {1: (50,), 2: (2,)} if how == "inner" else {1: (), 2: ()}
    assert sorted(out) == sorted((k, "same", *count[k]) for k in held if k in (1, 2))


def test_replicate_rows_splits_large_counts(spark):
    from quiver.operators.skew import replicate_rows
    df = spark.createDataFrame([("x", 10), ("y", 0), ("z", 3)], "v string, n bigint")
    out = replicate_rows(df, "n", chunk=4).groupBy("v").count().collect()
    assert {r.v: r["count"] for r in out} == {"x": 10, "z": 3}


def test_key_diff_statuses(spark):
    schema = "pk bigint, title string, category string, score double, embedding array<float>, " \
             "tags array<string>, ref_ids array<bigint>, meta string"
    a = spark.createDataFrame([(1, "t", "c", 1.0, [1.0], None, None, None),
                               (2, "t", "c", float("nan"), [1.0], None, None, None),
                               (3, "t", "c", 1.0, [1.0], None, None, None),
                               (4, "t", "c", 1.0, [1.0], None, None, None)], schema)
    b = spark.createDataFrame([(2, "t", "c", float("nan"), [1.0], None, None, None),
                               (3, "T", "c", 1.0, [1.5], None, None, None),
                               (4, "t", "c", 1.0, [1.0], None, None, None),
                               (4, "t", "c", 2.0, [1.0], None, None, None),
                               (5, "t", "c", 1.0, [1.0], None, None, None)], schema)
    got = {r.pk: (r.status, r.changed_fields) for r in diff.key_diff(a, b).collect()}
    assert got == {1: ("missing", []), 3: ("changed", ["embedding", "title"]),
                   4: ("duplicated", ["score"]), 5: ("extra", [])}


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_snapshot_does_not_depend_on_partitioning(spark, sf001, parts):
    ins = spark.read.parquet(f"{sf001}/insert_log.parquet").repartition(parts)
    dels = spark.read.parquet(f"{sf001}/delete_log.parquet").repartition(parts)
    base = snapshot.live_snapshot(spark.read.parquet(f"{sf001}/insert_log.parquet"),
                                  spark.read.parquet(f"{sf001}/delete_log.parquet")).rows
    other = snapshot.live_snapshot(ins, dels).rows
    cols = ["pk", "timestamp", "segment_id"]
    assert sorted(base.select(*cols).collect()) == sorted(other.select(*cols).collect())
