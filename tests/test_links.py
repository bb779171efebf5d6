"""Links by sparse terms and the neighbour graph, against exact searches in plain NumPy."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from plain_tables import current
from quiver.operators.neighbours import neighbour_graph
from quiver.plans import ingest_jobs as I
from quiver.plans import search_jobs as J
from table_folders import data_dir

SIZE = 30_000


def usable(terms):
    if terms is None or any(not 0 <= i < SIZE or w is None or not math.isfinite(w) for i, w in terms.items()):
        return False
    return any(terms.values())


def nearest_terms(own, terms, rows, k=5):
    if not usable(terms):
        return []
    found, norm = [], math.sqrt(sum(w * w for w in terms.values()))
    for pk, other in rows:
        if pk is not None and pk != own and usable(other):
            dot = sum(w * other[i] for i, w in sorted(terms.items()) if i in other)
            if dot > 0:
                found.append((-round(dot / norm / math.sqrt(sum(w * w for w in other.values())), 12), pk))
    return [(rank, pk, pytest.approx(-s)) for rank, (s, pk) in enumerate(sorted(found)[:k], 1)]


def by_request(found, *ids):
    out = {}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        out.setdefault(tuple(r[i] for i in ids), []).append((r["rank"], r["pk"], r["similarity"]))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_link_job(spark, scale):
    folder = data_dir(scale)
    rows = [(pk, None if r["terms"] is None else dict(r["terms"])) for pk, r in current(folder)[0].items()]
    got = by_request(J.link_new_rows(spark, folder), "file_name", "line_no")
    for line in I.load_json_lines(spark, folder).collect():
        assert got.pop((line.file_name, line.line_no), []) == nearest_terms(line.pk, line.terms, rows)
    assert not got


def right_share(vectors, graph, k=5):
    """Share of links that no more than ``k - 1`` others beat; checks keys, ranks and scores."""
    keys = sorted(vectors)
    units = np.array([vectors[key] for key in keys], float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    place, links, right = {key: i for i, key in enumerate(keys)}, {}, 0
    for r in graph:
        links.setdefault(r.pk, []).append((r["rank"], r.neighbour_pk, r.similarity))
    assert set(links) == set(keys)
    for key, found in links.items():
        found.sort()
        assert [rank for rank, *_ in found] == list(range(1, min(k, len(keys) - 1) + 1))
        assert key not in {n for _, n, _ in found} and len({n for _, n, _ in found}) == len(found)
        assert [(-s, n) for _, n, s in found] == sorted((-s, n) for _, n, s in found)
        scores = units @ units[place[key]]
        scores[place[key]] = -2
        for _, n, s in found:
            assert s == pytest.approx(scores[place[n]], abs=1e-6)
            right += (scores > scores[place[n]] + 1e-9).sum() < k
    return right / max(1, len(graph))


@pytest.mark.parametrize("n", [0, 1, 2, 4, 12])
def test_small_graphs_are_complete(spark, n):
    vectors = {f"k{i}": [float(i % 3), 1.0, -float(i)] for i in range(n)}
    odd = [("x", None), ("y", [0.0] * 3), ("z", [1.0]), (None, [1.0] * 3), ("w", [1.0, None, 1.0])]
    df = spark.createDataFrame([*vectors.items(), *odd], "pk string, embedding array<float>")
    graph = neighbour_graph(df, dim=3).collect()
    assert len(graph) == n * min(5, max(0, n - 1))
    assert n < 2 or right_share(vectors, graph) == 1


def test_graph_with_thousands_of_copies(spark):
    r = np.random.default_rng(3)
    vectors = {i: [1.0] * 8 if i < 3000 else r.normal(size=8).tolist() for i in range(6000)}
    df = spark.createDataFrame(list(vectors.items()), "pk long, embedding array<double>")
    graph = neighbour_graph(df.selectExpr("pk", "CAST(embedding AS array<float>) AS embedding"), dim=8).collect()
    assert right_share(vectors, graph) >= 0.9


def test_graph_over_many_cells(spark):
    r = np.random.default_rng(4)
    rows = np.repeat(r.normal(size=(6, 16)), 500, axis=0) + 0.3 * r.normal(size=(3000, 16))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "pk long, embedding array<float>")
    graph = neighbour_graph(df, dim=16, cell=100).collect()
    assert right_share({r.pk: r.embedding for r in df.collect()}, graph) >= 0.9


def test_best_rows_are_found_in_groups():
    from quiver.operators.neighbours import _best
    r = np.random.default_rng(6)
    for n in (3, 100, 1000, 5003):
        queries, rows = r.normal(size=(40, 8)), r.normal(size=(n, 8))
        want = np.sort(np.argsort(-(queries @ rows.T), axis=1)[:, :7], axis=1)
        assert np.sort(_best(queries, rows, 7), axis=1).tolist() == want.tolist()
