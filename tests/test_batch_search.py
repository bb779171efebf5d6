"""Many requests in one scan agree with one search at a time."""

import random

import pytest

from quiver.operators import search as S
from quiver.operators.batch_scoring import batch_search, count_range_hits

DIM = 8


@pytest.fixture(scope="module")
def rows(spark):
    r = random.Random(3)
    vectors = [[r.uniform(-1, 1) for _ in range(DIM)] for _ in range(60)]
    vectors += [vectors[0]] * 30 + [[0.0] * DIM, [1.0] * (DIM - 1), None]
    data = [(10 ** 17 + i if i != 5 else None, r.choice(["a", "b", None]), v, bytes(r.choices(range(256), k=4)))
            for i, v in enumerate(vectors)]
    return spark.createDataFrame(
        data, "pk bigint, category string, embedding array<float>, bin_code binary").repartition(5).cache()


def test_a_stored_vector_is_within_radius_zero_of_itself(rows):
    stored = [r.embedding for r in rows.where("size(embedding) = 8").limit(20).collect()]
    requests = [S.Request(i, "RANGE", "L2", 5, 0.0, dense=v) for i, v in enumerate(stored)]
    counts = {r.probe_id: r.hit_count for r in count_range_hits(rows, requests, dim=DIM).collect()}
    every = [r.embedding for r in rows.collect()]
    assert counts == {i: every.count(v) for i, v in enumerate(stored)}
    found = batch_search(rows, requests, dim=DIM, code_bytes=4).groupBy("probe_id").count().collect()
    assert {r.probe_id: r["count"] for r in found} == {i: min(5, n) for i, n in counts.items()}


def test_a_thousand_requests_match_single_searches(rows):
    r = random.Random(4)
    requests = []
    for i in range(1000):
        metric = r.choice(["COSINE", "IP", "L2", "HAMMING", "JACCARD"])
        requests.append(S.Request(
            i, "KNN", metric, r.randint(1, 12), category=r.choice([None, "a"]),
            dense=[r.uniform(-1, 1) for _ in range(DIM)], bits=bytes(r.choices(range(256), k=4))))
    found = {}
    for row in batch_search(rows, requests, dim=DIM, code_bytes=4).orderBy("probe_id", "rank").collect():
        found.setdefault(row.probe_id, []).append((row.rank, row.pk, row.score))
    for request in requests[:12]:
        binary = request.metric in ("HAMMING", "JACCARD")
        single = S.search(rows.where("category = 'a'") if request.category else rows,
                          request.bits if binary else request.dense, metric=request.metric, k=request.k,
                          vector_col="bin_code" if binary else "embedding", id_cols=("pk",), score_col="score")
        expected = sorted(((x.rank, x.pk, x.score) for x in single.collect()), key=lambda x: x[0])
        assert [x[::2] for x in found.get(request.request_id, [])] == [x[::2] for x in expected]
        assert [x[1] for x in found.get(request.request_id, [])] == [x[1] for x in expected]
