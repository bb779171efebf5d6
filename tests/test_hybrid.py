"""Fused dense and sparse search, and recall of one-bit codes, against plain Python."""

import math
import random

import pytest

from plain_tables import cosine, current, rows_of
from quiver.functions import vectors as V
from quiver.operators import search as S
from quiver.operators.batch_scoring import batch_search
from quiver.plans import search_jobs as J
from table_folders import data_dir


def fused(rows, request, size=30_000):
    """Best rows of (pk, category, embedding, terms) for one request, ranked in full."""
    dense, sparse = [], []
    for pk, category, vector, terms in rows:
        if request.category not in (None, category):
            continue
        similar = cosine(vector, request.dense)
        if similar is not None and similar > 0:
            dense.append((-similar, pk))
        if terms is not None and all(0 <= i < size and w is not None and math.isfinite(w) for i, w in terms.items()):
            inner = 0.0
            for i, w in terms.items():
                inner += w * request.terms.get(i, 0.0)
            if inner > 0:
                sparse.append((-inner, pk))
    places = [{pk: i for i, (_, pk) in enumerate(sorted(side), 1)} for side in (dense, sparse)]
    scored = [(-sum(1 / (60 + p[pk]) for p in places if pk in p), pk) for pk in {*places[0], *places[1]}]
    return [(rank, pk, pytest.approx(-s), places[0].get(pk), places[1].get(pk))
            for rank, (s, pk) in enumerate(sorted(scored)[:request.k], 1)]


def by_request(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        out.setdefault(r.probe_id, []).append((r["rank"], r.pk, r.score, r.dense_rank, r.sparse_rank))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hybrid_job(spark, scale):
    folder = data_dir(scale)
    rows = [(pk, r["category"], r["embedding"], None if r["terms"] is None else dict(r["terms"]))
            for pk, r in current(folder)[0].items()]
    got = by_request(J.hybrid_search(spark, folder))
    for p in rows_of(folder, "probes"):
        if p["search_type"] == "KNN":
            request = S.Request(p["probe_id"], "KNN", "COSINE", p["k"], category=p["category"], dense=p["dense"],
                                terms=dict(p["terms"]))
            assert got.pop(p["probe_id"], []) == fused(rows, request)
    assert not got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_recall_of_every_code_length(spark, scale):
    folder = data_dir(scale)
    rows = {pk: r["embedding"] for pk, r in current(folder)[0].items() if cosine(r["embedding"], [1.0] * 64) is not None}
    got = {(r.probe_id, r.code_bytes): (r.n_found, r.recall) for r in J.binary_code_recall(spark, folder).collect()}
    want = {}
    for p in rows_of(folder, "probes"):
        if p["search_type"] != "KNN":
            continue
        query, k = p["dense"], p["k"]
        true = {pk for _, pk in sorted((-cosine(v, query), pk) for pk, v in rows.items())[:k]}
        for n in range(1, 9):
            apart = sorted((sum((a > 0) != (b > 0) for a, b in zip(v[:8 * n], query[:8 * n], strict=True)), pk)
                           for pk, v in rows.items())
            both = len(true & {pk for _, pk in apart[:k]})
            want[p["probe_id"], n] = both, (both / len(true) if true else None)
    assert got == want


@pytest.mark.parametrize("n_bytes", [1, 3, 4, 7, 9])
def test_signed_byte_codes_of_any_length(spark, n_bytes):
    r = random.Random(n_bytes)
    codes = [[r.randrange(-128, 128) for _ in range(n_bytes)] for _ in range(60)] + [None, [], [0] * (n_bytes + 1)]
    df = spark.createDataFrame(list(enumerate(codes)), "pk long, code array<tinyint>").selectExpr("*", "'x' AS category")
    query = codes[5]
    for metric in ("HAMMING", "JACCARD"):
        def score(code):
            a, b = (int.from_bytes(bytes(x & 255 for x in c), "big") for c in (code, query))
            if metric == "HAMMING":
                return (a ^ b).bit_count()
            return 1 - (a & b).bit_count() / (a | b).bit_count() if a | b else 0.0
        want = sorted((score(c), i) for i, c in enumerate(codes) if c and len(c) == n_bytes)[:10]
        one = S.search(df, query, metric=metric, k=10, vector_col="code", id_cols=("pk",), score_col="score").collect()
        many = batch_search(df, [S.Request(1, "KNN", metric, 10, bits=bytes(b & 255 for b in query))],
                            dense_col=None, binary_col="code", code_bytes=n_bytes).collect()
        for found in (one, many):
            assert [(x.score, x.pk) for x in sorted(found, key=lambda x: x["rank"])] == [
                (pytest.approx(s), i) for s, i in want]


def test_sign_code_bits(spark):
    v = [1.0, -1.0, 0.0, 2.0] + [0.0] * 3 + [float("inf")] + [-1.0] * 7 + [0.1]
    df = spark.createDataFrame([(v,)], "v array<float>")
    assert df.select(V.sign_code("v", 2)).first()[0] == [0b10010001 - 256, 1]
