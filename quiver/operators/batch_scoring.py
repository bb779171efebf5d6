"""Many search requests over one scan.

Each task scores its rows against all requests at once, in blocks of Arrow
columns, and keeps each request's best ``k`` rows by score and ids.  Sums run
over the dimensions in order, with the same double arithmetic as the metric
expressions of a single search, so both report the same scores and agree on
ties and on rows that lie exactly on a bound.  The shuffle carries at most
``k`` rows per request and task, and the plan does not grow with the requests.
"""

from __future__ import annotations

import math
from itertools import groupby
from typing import Optional, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F, types as T

from ..functions.vectors import binary_is_valid, code_column, code_to_bytes, dense_is_valid
from . import search as S

BLOCK = 1 << 21     # scores held at once


class RequestGroup:
    """Requests of one metric, scored together."""

    def __init__(self, metric: str, requests: Sequence[S.Request], distance_threshold: Optional[float]):
        self.metric, self.requests = metric, requests
        self.column = "_bin" if metric in ("HAMMING", "JACCARD") else "_dense"
        self.sign = -1.0 if S.HIGHER_IS_BETTER[metric] else 1.0
        if self.column == "_bin":
            codes = np.unpackbits(np.array([np.frombuffer(code_to_bytes(r.bits), np.uint8) for r in requests]), axis=1)
            # Bits that each request compares; all of them unless it names fewer bytes.
            self.used = np.array([np.arange(codes.shape[1]) < 8 * (r.code_bytes or codes.shape[1]) for r in requests])
            self.queries = (codes * self.used).astype(np.float32)
        else:
            self.queries = np.array([[float(x) for x in r.dense] for r in requests])
        if metric == "COSINE":
            self.norms = np.array([math.sqrt(sum(float(x) * float(x) for x in r.dense)) for r in requests])
            if not (np.isfinite(self.norms) & (self.norms > 0)).all():
                raise ValueError("query vectors must have a finite, nonzero norm")
        bounds = [_bounds(r, distance_threshold) for r in requests]
        self.low = np.array([-np.inf if lo is None else lo for lo, _ in bounds])
        self.high = np.array([np.inf if hi is None else hi for _, hi in bounds])

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Score of every row for every request; NaN where there is none."""
        if self.column == "_bin":
            both = rows @ self.queries.T
            bits = rows.sum(axis=1)[:, None] if self.used.all() else rows @ self.used.T.astype(np.float32)
            either = bits + self.queries.sum(axis=1) - both
            if self.metric == "HAMMING":
                return (either - both).astype(float)
            return np.where(either == 0, 0.0, 1.0 - both.astype(float) / np.maximum(either, 1))
        total, squares = np.zeros((len(rows), len(self.queries))), np.zeros(len(rows))
        for x, q in zip(rows.T, self.queries.T):
            term = x[:, None] - q if self.metric == "L2" else x[:, None] * q
            total += term * term if self.metric == "L2" else term
            squares += x * x
        if self.metric == "L2":
            return np.sqrt(total)
        if self.metric == "IP":
            return total
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(squares[:, None] > 0, total / (np.sqrt(squares)[:, None] * self.norms), np.nan)

    def blocks(self, batch: pa.RecordBatch):
        """(row numbers, scores, whether each score qualifies), block by block."""
        column = batch.column(batch.schema.get_field_index(self.column))
        valid = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
        step = max(1, BLOCK // len(self.requests))
        for start in range(0, len(valid), step):
            places = valid[start:start + step]
            values = column.take(pa.array(places))
            if self.column == "_bin":
                data = np.frombuffer(b"".join(values.to_pylist()), np.uint8).reshape(len(places), -1)
                rows = np.unpackbits(data, axis=1).astype(np.float32)
            else:
                rows = values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(places), -1)
            scores = self.scores(rows)
            hit = (scores >= self.low) & (scores <= self.high)
            for category in {r.category for r in self.requests} - {None}:
                inside = pc.fill_null(pc.equal(batch.column(batch.schema.get_field_index("_cat")), category), False)
                inside = inside.to_numpy(zero_copy_only=False)[places]
                hit[:, [r.category == category for r in self.requests]] &= inside[:, None]
            yield places, scores, hit


def _bounds(r: S.Request, distance_threshold: Optional[float]):
    """(lo, hi) bounds on the raw score that qualify a row for request ``r``."""
    higher = S.HIGHER_IS_BETTER[r.metric]
    if r.search_type == "RANGE":
        if r.radius is None:
            return None, float("-inf")  # nothing qualifies
        bound = (1.0 - r.radius) if r.metric == "COSINE" else r.radius
    else:
        if r.threshold != "default":
            bound = r.threshold
        elif r.metric == "L2":
            bound = distance_threshold
        else:
            bound = S.default_threshold(r.metric)
    if bound is None:
        return None, None
    return (bound, None) if higher else (None, bound)


def _groups(requests: Sequence[S.Request], distance_threshold: Optional[float]) -> list[RequestGroup]:
    by_metric = sorted(requests, key=lambda r: r.metric)
    return [RequestGroup(metric, list(some), distance_threshold)
            for metric, some in groupby(by_metric, key=lambda r: r.metric)]


def _best_rows(groups: list[RequestGroup], ids: list[str]):
    """The task that keeps each request's best rows."""
    order = [(name, "ascending") for name in ["_key", *ids]]

    def run(batches):
        best: dict[int, pa.Table] = {}
        worst = [np.full(len(g.requests), np.inf) for g in groups]
        for batch in batches:
            for group, limit in zip(groups, worst):
                for places, scores, hit in group.blocks(batch):
                    keys = group.sign * scores
                    hit &= keys <= limit
                    for j in np.flatnonzero(hit.any(axis=0)):
                        request, rows = group.requests[j], np.flatnonzero(hit[:, j])
                        k = int(request.k)
                        if len(rows) > k:       # ties with the k-th stay
                            rows = rows[keys[rows, j] <= np.partition(keys[rows, j], k - 1)[k - 1]]
                        found = pa.table(
                            {"_rid": np.full(len(rows), int(request.request_id)), "_k": np.full(len(rows), k),
                             "_key": keys[rows, j], "_score": scores[rows, j],
                             **{name: batch.column(i).take(pa.array(places[rows])) for i, name in enumerate(ids)}})
                        if request.request_id in best:
                            found = pa.concat_tables([best[request.request_id], found])
                        first = pc.sort_indices(found, sort_keys=order, null_placement="at_start")[:k]
                        best[request.request_id] = found = found.take(first)
                        if len(found) == k:
                            limit[j] = found.column("_key")[-1].as_py()
        for found in best.values():
            yield from found.combine_chunks().to_batches()

    return run


def _scored_columns(df: DataFrame, id_cols, ids, dense_col, binary_col, category_col, dim, code_bytes) -> DataFrame:
    """Only what scoring reads: ids, category and valid vectors."""
    dense, code = F.lit(None).cast("array<float>"), F.lit(None).cast("binary")
    if dense_col is not None:
        dense = F.when(dense_is_valid(dense_col, dim), F.col(dense_col))
    if binary_col is not None:
        code = code_column(binary_col, df.schema[binary_col].dataType)
        code = F.when(binary_is_valid(code, code_bytes), code)
    return df.select(*[F.col(c).alias(i) for c, i in zip(id_cols, ids)], F.col(category_col).alias("_cat"),
                     dense.alias("_dense"), code.alias("_bin"))


def batch_search(df: DataFrame, requests: Sequence[S.Request], *, dense_col: str | None = "embedding",
                 binary_col: str | None = "bin_code", category_col: str = "category",
                 id_cols: Sequence[str] = ("pk",), knn_distance_threshold: Optional[float] = None,
                 dim: int = 64, code_bytes: int = 16, score_col: str = "score", rank_col: str = "rank",
                 request_col: str = "probe_id") -> DataFrame:
    """Run every request over ``df`` in one scan; see the module notes.

    Dense requests (COSINE, IP, L2) score ``dense_col``; binary requests
    (HAMMING, JACCARD) score ``binary_col``, of bytes or of signed bytes in an
    array.  Rows without such a column are given as None.  A request's
    ``category`` limits it to rows whose ``category_col`` equals it exactly.
    Returns ``(request_col, rank_col, *id_cols, score_col)``; without requests
    there are no rows.
    """
    ids = [f"_id{i}" for i in range(len(id_cols))]
    slim = _scored_columns(df, id_cols, ids, dense_col, binary_col, category_col, dim, code_bytes)
    schema = T.StructType([T.StructField("_rid", T.LongType()), T.StructField("_k", T.LongType()),
                           T.StructField("_key", T.DoubleType()), T.StructField("_score", T.DoubleType()),
                           *[T.StructField(i, df.schema[c].dataType) for c, i in zip(id_cols, ids)]])
    found = slim.mapInArrow(_best_rows(_groups(requests, knn_distance_threshold), ids), schema)
    place = F.row_number().over(Window.partitionBy("_rid").orderBy("_key", *ids))
    return (found.withColumn(rank_col, place).where(F.col(rank_col) <= F.col("_k"))
            .select(F.col("_rid").alias(request_col), rank_col,
                    *[F.col(i).alias(c) for c, i in zip(id_cols, ids)], F.col("_score").alias(score_col)))


def all_matches(df: DataFrame, requests: Sequence[S.Request], *, dense_col: str = "embedding",
                binary_col: str = "bin_code", category_col: str = "category", id_cols: Sequence[str] = ("pk",),
                dim: int = 64, code_bytes: int = 16) -> DataFrame:
    """Every (request, row) within the request's bounds, whatever its ``k``:
    ``(probe_id, *id_cols, score, badness)``, where a lower ``badness`` is a better
    score.  Row by row, so ``df`` may be a stream."""
    ids = [f"_id{i}" for i in range(len(id_cols))]
    groups = _groups(requests, None)

    def run(batches):
        for batch in batches:
            for group in groups:
                numbers = np.array([int(r.request_id) for r in group.requests])
                for places, scores, hit in group.blocks(batch):
                    row, j = np.nonzero(hit)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(numbers[j]), *[batch.column(i).take(pa.array(places[row])) for i in range(len(ids))],
                         pa.array(scores[row, j]), pa.array(group.sign * scores[row, j])],
                        ["probe_id", *id_cols, "score", "badness"])

    schema = T.StructType([T.StructField("probe_id", T.LongType()), *[df.schema[c] for c in id_cols],
                           T.StructField("score", T.DoubleType()), T.StructField("badness", T.DoubleType())])
    return _scored_columns(df, id_cols, ids, dense_col, binary_col, category_col, dim, code_bytes).mapInArrow(run, schema)


def count_range_hits(df: DataFrame, requests: Sequence[S.Request], *, dense_col: str = "embedding",
                     dim: int = 64) -> DataFrame:
    """Exact uncapped hit count of each dense RANGE request, in one scan:
    ``(probe_id, metric, hit_count, returned_count)``."""
    groups = _groups([S.Request(r.request_id, r.search_type, r.metric, r.k, r.radius, dense=r.dense)
                      for r in requests], None)

    def run(batches):
        counts = [np.zeros(len(g.requests), np.int64) for g in groups]
        for batch in batches:
            for group, count in zip(groups, counts):
                for _, _, hit in group.blocks(batch):
                    count += hit.sum(axis=0)
        for group, count in zip(groups, counts):
            yield pa.RecordBatch.from_pydict({
                "probe_id": np.array([int(r.request_id) for r in group.requests]),
                "metric": [group.metric] * len(count),
                "k": np.array([int(r.k) for r in group.requests]), "n": count})

    vectors = df.select(F.when(dense_is_valid(dense_col, dim), F.col(dense_col)).alias("_dense"))
    return (vectors.mapInArrow(run, "probe_id bigint, metric string, k bigint, n bigint")
            .groupBy("probe_id", "metric", "k").agg(F.sum("n").alias("hit_count"))
            .select("probe_id", "metric", "hit_count", F.least("hit_count", "k").alias("returned_count")))
