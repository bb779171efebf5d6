"""Hand-computed scores and the edge cases of the metric expressions."""

import math

import pytest
from pyspark.sql import functions as F

from quiver.functions import vectors as V
from quiver.operators import search as S

INF, NAN = float("inf"), float("nan")


def _one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_dense_scores_and_invalid_vectors(spark):
    q = [1.0, 2.0, 2.0]
    rows = [([2.0, 0.0, 1.0],), (None,), ([1.0, None, 2.0],), ([],), ([1.0, 2.0],), ([0.0, 0.0, 0.0],),
            ([NAN, 1.0, 1.0],), ([INF, 1.0, 1.0],), ([-1.0, -2.0, -2.0],)]
    schema = "v array<float>"
    ip = _one(spark, V.dense_ip("v", q), rows, schema)
    l2 = _one(spark, V.dense_l2("v", q), rows, schema)
    cos = _one(spark, V.dense_cosine("v", q), rows, schema)
    assert ip[0] == 4.0 and l2[0] == pytest.approx(math.sqrt(1 + 4 + 1)) and cos[0] == pytest.approx(4 / (math.sqrt(5) * 3))
    for i in (1, 2, 3, 4, 6, 7):
        assert ip[i] is None and l2[i] is None and cos[i] is None
    # all-zero: valid for IP and L2, undefined for cosine
    assert ip[5] == 0.0 and l2[5] == 3.0 and cos[5] is None
    assert cos[8] == pytest.approx(-1.0)


def test_binary_scores(spark):
    # Bytes of 0x80 and above count as unsigned; four-byte codes for brevity.
    code = bytes.fromhex("ff00ff00")
    rows = [(bytes.fromhex("ff00ff00"),), (bytes.fromhex("00ff00ff"),), (bytes.fromhex("80000000"),),
            (bytes.fromhex("00000000"),), (bytes.fromhex("ff00"),), (None,)]
    ham = _one(spark, V.hamming("b", code), rows, "b binary")
    jac = _one(spark, V.jaccard("b", code), rows, "b binary")
    assert ham[:4] == [0, 32, 15, 16] and ham[4] is None and ham[5] is None
    assert jac[0] == 0.0 and jac[1] == 1.0 and jac[2] == pytest.approx(1 - 1 / 16) and jac[3] == 1.0
    zero = _one(spark, V.jaccard("b", bytes(4)), [(bytes(4),)], "b binary")
    assert zero == [0.0]


def test_sparse_scores(spark):
    q = {1: 1.0, 5: 2.0}
    rows = [({1: 3.0, 7: 4.0},), ({},), (None,), ({2: 1.0},), ({5: 2.0, 1: 1.0},)]
    schema = "m map<bigint,float>"
    ip = _one(spark, V.sparse_ip("m", q), rows, schema)
    l2 = _one(spark, V.sparse_l2("m", q), rows, schema)
    cos = _one(spark, V.sparse_cosine("m", q), rows, schema)
    assert ip == [3.0, 0.0, None, 0.0, 5.0]
    assert l2[0] == pytest.approx(math.sqrt(4 + 16 + 4)) and l2[1] == pytest.approx(math.sqrt(5)) and l2[2] is None
    assert cos[0] == pytest.approx(3 / (5 * math.sqrt(5))) and cos[1] is None and cos[4] == pytest.approx(1.0)


def test_sparse_and_dense_agree(spark):
    dense = [0.5, 0.0, -1.5, 2.0]
    sparse = {i: v for i, v in enumerate(dense) if v != 0}
    q = [1.0, 2.0, 0.0, -1.0]
    qs = {i: v for i, v in enumerate(q) if v != 0}
    d = spark.createDataFrame([(dense, sparse)], "v array<float>, m map<bigint,float>")
    r = d.select(V.dense_ip("v", q), V.sparse_ip("m", qs), V.dense_l2("v", q), V.sparse_l2("m", qs),
                 V.dense_cosine("v", q), V.sparse_cosine("m", qs)).first()
    assert r[0] == pytest.approx(r[1]) and r[2] == pytest.approx(r[3]) and r[4] == pytest.approx(r[5])


def test_search_bounds_ties_and_caps(spark):
    # Rows on the bound, a tie at rank k, k above the row count, NULL scores.
    rows = [(1, 1, [1.0, 0.0]), (2, 1, [0.0, 1.0]), (3, 1, [1.0, 0.0]), (4, 1, None), (0, 1, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "pk bigint, timestamp bigint, embedding array<float>")
    top = S.search(df, [1.0, 0.0], metric="COSINE", k=2).collect()
    assert [r.pk for r in top] == [1, 3] and [r.rank for r in top] == [1, 2]
    many = S.search(df, [1.0, 0.0], metric="COSINE", k=10).collect()
    assert [r.pk for r in many] == [1, 3, 0, 2]
    # range: pk 2 lies exactly on the bound sqrt(2) and is a hit
    rng = S.search(df, [1.0, 0.0], metric="L2", search_type="RANGE", radius=math.sqrt(2.0), k=10).collect()
    assert sorted(r.pk for r in rng) == [0, 1, 2, 3]
    empty = S.search(df.where("pk > 100"), [1.0, 0.0], metric="IP", k=3).collect()
    assert empty == []
    with pytest.raises(ValueError):
        S.search(df, [1.0, 0.0], metric="HAMMING", k=1)
    with pytest.raises(ValueError):
        S.search(df, [1.0, 0.0], metric="COSINE", k=0)


def test_search_plan_has_no_exchange_and_no_python(spark, sf0001):
    df = spark.read.parquet(f"{sf0001}/insert_log.parquet")
    res = S.search(df, [0.1] * 64, metric="COSINE", k=5, keep_columns=False)
    plan = res._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = df.where(F.col("timestamp") > 5).select("pk")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp,5)]" in scan
    assert "ReadSchema: struct<pk:bigint,timestamp:bigint>" in scan


def test_unrolled_and_compact_scores_agree(spark, sf001):
    from quiver.plans import search_jobs as sj
    df = spark.read.parquet(f"{sf001}/insert_log.parquet")
    q = [0.05 * ((i % 7) - 3) for i in range(64)]
    for fn in (V.dense_ip, V.dense_l2, V.dense_cosine):
        a = df.select(fn("embedding", q, False).alias("a"), fn("embedding", q, True).alias("b")).collect()
        assert all((r.a is None and r.b is None) or r.a == r.b for r in a)
    compact = sj.knn_dense_cosine(spark, sf001).collect()
    spark.conf.set("spark.quiver.unrolledMinBytes", "0")
    try:
        assert V.prefer_unrolled(df)
        assert sj.knn_dense_cosine(spark, sf001).collect() == compact
    finally:
        spark.conf.unset("spark.quiver.unrolledMinBytes")
