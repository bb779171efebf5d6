import numpy as np
import pytest
from quiver.operators.similarity import knn_join, similar_pairs
from quiver.plans.common import tables


def _cos(X):
    U = X / np.linalg.norm(X, axis=1, keepdims=True)
    return U @ U.T


def test_knn_join_with_copies_and_groups(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(20, 8))
    C = np.concatenate([np.repeat(centres[:1], 150, axis=0), np.repeat(centres, 20, axis=0)
                        + r.normal(scale=0.01, size=(400, 8))]).astype(np.float32).astype(float)
    Q = np.concatenate([C[:2], C[200:500:30], -C[:1]])
    schema = "{0} string, vec array<double>"
    cands = spark.createDataFrame([(f"c{i:03}", v.tolist()) for i, v in enumerate(C)], schema.format("cid"))
    queries = spark.createDataFrame([(f"q{i:03}", v.tolist()) for i, v in enumerate(Q)], schema.format("qid"))
    got = sorted((x.qid, x["rank"], x.cid) for x in knn_join(queries, cands, 7, dim=8, block=40).collect())
    near = np.round(_cos(np.concatenate([Q, C]))[:len(Q), len(Q):], 12)
    assert got == [(f"q{i:03}", n + 1, f"c{j:03}") for i in range(len(Q))
                   for n, j in enumerate(np.argsort(-near[i], kind="stable")[:7])]
    few = knn_join(queries, cands.limit(3), 7, dim=8).groupBy("qid").count().collect()
    assert [x["count"] for x in few] == [3] * len(Q)
    assert knn_join(queries, cands.limit(0), 7, dim=8).isEmpty()
    assert knn_join(queries.limit(0), cands, 7, dim=8).isEmpty()
    assert similar_pairs(cands.limit(0), 0.9, dim=8, id_col="cid", vec="vec").isEmpty()


def test_spread_groups_are_not_copied_to_many_cells():
    from quiver.operators.similarity import _cells, _far_pivots
    r = np.random.default_rng(5)
    centres = r.normal(size=(20, 64))
    rows = centres[r.integers(0, 20, 4000)] + 0.42 * r.normal(size=(4000, 64))      # similarity about 0.85
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    pivots = _far_pivots(rows[:2000], 1024, 1_000_000, 0.32, 1 << 16)
    home, visits = _cells(rows, pivots, 0.32)
    assert visits.sum() < 0.5 * len(rows) and np.bincount(home).max() < 0.1 * len(rows)


def test_pairs_of_copies_across_blocks(spark):
    vectors = [[1.0, float(i // 30 % 2), 0.0] for i in range(120)]
    rows = spark.createDataFrame([(f"k{i:03}", v) for i, v in enumerate(vectors)], "pk string, embedding array<float>")
    got = [(x.pk_a, x.pk_b) for x in similar_pairs(rows, 0.9, dim=3, block=16).collect()]
    assert sorted(got) == [(f"k{i:03}", f"k{j:03}") for i in range(120) for j in range(i + 1, 120)
                           if vectors[i] == vectors[j]]


def test_queries_visit_only_cells_in_reach():
    import pandas as pd

    from quiver.operators.similarity import _visits
    pivots, near = np.eye(6), pd.DataFrame({"_cell": np.repeat(np.arange(5), 3), "_far": [0.0, 0.1, 0.2] * 5})
    radius = np.array([0.2] * 5 + [-np.inf])
    queries = pd.DataFrame({"_v": [[1.0, 0.1, 0, 0, 0, 0], [0, 0, 1.0, 1.0, 0, 0]]})
    cells = [next(_visits(pivots, near, radius, k, 6)([queries]))["_cells"].tolist() for k in (3, 100)]
    assert cells == [[[0], [2, 3]], [[0, 1, 2, 3, 4]] * 2]


def test_few_distances_are_held_at_once():
    import pandas as pd

    from quiver.operators.similarity import _homes, _visits
    pivots = np.eye(4096, 8) + 0.1
    rows = pd.DataFrame({"_v": list(np.random.default_rng(2).normal(size=(2000, 8)))})
    near = pd.DataFrame({"_cell": [0, 1], "_far": [0.1, 0.1]})
    for task in (_homes(pivots, 8), _visits(pivots, near, np.zeros(4096), 1, 8)):
        parts = [len(part) for part in task([rows])]
        assert sum(parts) == 2000 and max(parts) * len(pivots) <= 1 << 20


def test_stored_index_reads_only_the_lists_it_needs(spark, tmp_path):
    from quiver.operators import ann
    r = np.random.default_rng(8)
    vectors = np.repeat(np.eye(6), 40, axis=0) + r.normal(scale=0.01, size=(240, 6))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "pk long, embedding array<float>")
    ann.build_index(rows, f"{tmp_path}/index", dim=6, n_lists=6)
    index = ann.load_index(spark, f"{tmp_path}/index")
    assert index.rows.count() == 240
    found = ann.search(index, [(1, vectors[50], 3)], n_probe=1, depth=1)
    near = _cos(vectors)[50]
    assert [x.pk for x in found.orderBy("rank").collect()] == np.argsort(-near)[:3].tolist()
    assert "PartitionFilters: [isnotnull(_list" in found._jdf.queryExecution().executedPlan().toString()
