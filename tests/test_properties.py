"""Properties checked on random small inputs."""

from collections import Counter

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quiver.functions import vectors as V
from quiver.operators import audit, diff

keys = st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=6)), max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(keys)
def test_audit_rows_add_up(spark, pks):
    df = spark.createDataFrame([(k,) for k in pks], "pk bigint")
    s = audit.audit_summary(df).first()
    c = Counter(k for k in pks if k is not None)
    assert s.total_rows == len(pks)
    assert s.duplicate_rows == sum(n for n in c.values() if n > 1)
    assert s.unique_rows == sum(1 for n in c.values() if n == 1)
    assert s.null_key_rows == sum(1 for k in pks if k is None)
    assert s.duplicate_rows + s.unique_rows + s.null_key_rows == s.total_rows


@SETTINGS
@given(keys, keys)
def test_multiset_difference_matches_counters(spark, a, b):
    da = spark.createDataFrame([(k,) for k in a], "pk bigint")
    db = spark.createDataFrame([(k,) for k in b], "pk bigint")
    rep = diff.diff_report(da, db)
    s = rep.summary.first()
    ca, cb = Counter(a), Counter(b)
    assert Counter(r.pk for r in rep.only_a.collect()) == ca - cb
    assert Counter(r.pk for r in rep.only_b.collect()) == cb - ca
    assert s.a_total - s.a_only == s.b_total - s.b_only


vec = st.lists(st.floats(min_value=-2, max_value=2, allow_nan=False, width=32), min_size=6, max_size=6)


@SETTINGS
@given(vec, vec)
def test_sparse_scores_equal_dense_scores(spark, v, q):
    if not any(q):
        q = [1.0] + q[1:]
    sparse = {i: x for i, x in enumerate(v) if x != 0}
    qs = {i: x for i, x in enumerate(q) if x != 0}
    r = spark.createDataFrame([(v, sparse)], "v array<float>, m map<bigint,float>").select(
        V.dense_ip("v", q).alias("ip"), V.sparse_ip("m", qs).alias("sip"),
        V.dense_l2("v", q).alias("l2"), V.sparse_l2("m", qs).alias("sl2"),
        V.dense_cosine("v", q).alias("c"), V.sparse_cosine("m", qs).alias("sc")).first()
    assert np.isclose(r.ip, r.sip, atol=1e-9) and np.isclose(r.l2, r.sl2, atol=1e-9)
    assert (r.c is None and r.sc is None) or np.isclose(r.c, r.sc, atol=1e-9)


def test_segment_reads_prune_folders(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F
    from quiver.schema import load_schema
    from quiver.sinks import collection as C
    schema = load_schema(spark.read.parquet(f"{sf0001}/field_specs.parquet"), "article_chunks")
    root = str(tmp_path / "c")
    C.create_collection(spark, root, schema)
    C.append(spark, root, spark.read.parquet(f"{sf0001}/insert_log.parquet").drop("written_at"),
             check_limits=False)
    q = C.read_inserts(spark, root).where((F.col("partition_id") == 462300000000000101)
                                          & (F.col("segment_id") == 462310000000000000)).select("pk")
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(partition_id" in plan and "ReadSchema: struct<pk:bigint>" in plan


def test_running_count_carries_across_partitions(spark):
    import pandas as pd
    from pyspark.sql import functions as F
    from quiver.operators.ranking import running_count
    rng = np.random.default_rng(3)
    # One hot group far larger than a partition, plus many small groups.
    g = np.concatenate([np.zeros(6000, dtype=int), rng.integers(1, 200, 2000)])
    t = rng.integers(0, 50, len(g))
    w = rng.integers(0, 3, len(g))
    pdf = pd.DataFrame({"g": g, "t": t, "k": np.arange(len(g)), "w": w})
    df = spark.createDataFrame(pdf).repartition(8)
    # Keep the sorted range partitions apart so the hot group spans several.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = running_count(df, ["g"], [F.col("t"), F.col("k")], "w").toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    pdf = pdf.sort_values(["g", "t", "k"])
    pdf["want"] = pdf.groupby("g")["w"].cumsum() - pdf["w"]
    merged = got.merge(pdf[["k", "want"]], on="k")
    assert len(merged) == len(pdf)
    assert (merged["_before"] == merged["want"]).all()
