"""Exact similarity joins over dense vectors without a quadratic shuffle.

Two joins are provided, both exact and both bounded per task:

* :func:`knn_join` - for each query vector, its ``k`` most cosine-similar
  candidates.  Candidates lie in the cell of their nearest pivot.  The ``k``
  candidates nearest to each pivot bound how far a query's ``k``-th neighbour can
  be, and the query is sent only to cells that reach into that distance.  Cells
  are split into blocks of at most about ``block`` rows; a task compares one block of
  queries with one of candidates and keeps each query's best ``k``.

* :func:`similar_pairs` - every pair of vectors with cosine similarity at or
  above a threshold.  Unit vectors belong to the cell of their nearest pivot; the
  pivots lie far from each other.  A vector can be within distance ``r`` of one in
  another cell only if it lies within ``r`` of the plane halfway between the two
  pivots.  It visits those cells that come before its own, so every pair meets
  once.  Each cell is split into blocks of about ``block`` rows, and a task compares
  two of them; only qualifying pairs leave it, with their similarity.

Reported similarities are summed in the order of the search operators'
expressions, so they are the same to the last digit.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F, types as T

from ..session import cut_lineage

DEFAULT_BLOCK = 2048
MAX_PIVOTS = 4096
PAIR_BLOCK = 1 << 16    # rows of a cell that travel together when all pairs are compared
PAIR_PIVOTS = 1024
SAMPLE = 4096           # rows that pivots are chosen from
SCORES = 1 << 22        # numbers that a task holds in one matrix
MOVE = 5000             # comparisons that take as long as sending one row
FLOAT_ERROR = 1e-5      # more than that of a product of unit vectors in single precision
NEAREST = 1 << 20       # distances to pivots that bound a search, at most
ROUNDING = 1e-6         # more than the error of a distance between unit vectors


def _kernels():
    """NumPy helpers for task code, built as closures so they are shipped
    with the task instead of being imported on the executors."""
    def unit(vec):
        n = np.linalg.norm(vec, axis=1)
        n[n == 0] = 1.0
        return vec / n[:, None]

    def stack(series, dim):
        if len(series) == 0:
            return np.zeros((0, dim))
        return np.stack([np.asarray(v, dtype=np.float64) for v in series.values])

    def slices(batches, width):
        """Parts of the batches whose rows have at most about a million numbers, at ``width`` each."""
        step = max(1, (1 << 20) // width)
        for pdf in batches:
            for start in range(0, len(pdf), step):
                yield pdf.iloc[start:start + step]
    return unit, stack, slices


_unit, _stack, _slices = _kernels()


def _blocks(n: int, block: int) -> int:
    return max(1, int(math.ceil(n / float(block))))


def _pivots(vectors: DataFrame, key: str, count: int, seed: int = 42) -> np.ndarray:
    """Unit vectors of a repeatable sample of ``count`` rows (key, _v)."""
    rows = vectors.orderBy(F.xxhash64(F.col(key), F.lit(seed)), key).limit(count).select("_v").collect()
    return _unit(np.array([r["_v"] for r in rows], dtype=np.float64)) if rows else np.zeros((0, 0))


def _homes(pivots: np.ndarray, dim: int):
    """The task that finds the nearest pivot of each candidate."""
    unit, stack, slices = _kernels()

    def run(batches):
        for pdf in slices(batches, len(pivots)):
            far = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (unit(stack(pdf["_v"], dim)) @ pivots.T)))
            yield pdf.assign(_cell=far.argmin(axis=1).astype(np.int32), _far=far.min(axis=1))
    return run


def _visits(pivots: np.ndarray, near: pd.DataFrame, radius: np.ndarray, k: int, dim: int):
    """The task that lists the cells that may hold one of a query's ``k`` nearest.

    ``near`` has the distances (_cell, _far) of candidates from their pivots: none
    of them is farther from a query than the way through its pivot.
    """
    unit, stack, slices = _kernels()
    cell, way = near["_cell"].to_numpy(), near["_far"].to_numpy()
    step = max(1, (1 << 20) // len(near))

    def run(batches):
        for pdf in slices(batches, len(pivots)):
            far = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (unit(stack(pdf["_v"], dim)) @ pivots.T)))
            cells = []
            for start in range(0, len(far), step):
                some = far[start:start + step]
                bound = (np.partition(some[:, cell] + way, k - 1, axis=1)[:, k - 1] if len(way) >= k
                         else np.full(len(some), np.inf))
                cells += [np.flatnonzero(row).tolist() 
                          for row in (some - radius <= bound[:, None] + ROUNDING) & (radius >= 0)]
            yield pdf.assign(_cells=cells)
    return run


def _nearest(k: int, dim: int, carry: tuple):
    """The task that finds the ``k`` best candidates of one block for each query of
    another."""
    unit, stack, _ = _kernels()

    def norms(rows):
        total = np.zeros(len(rows))
        for x in rows.T:
            total += x * x
        return np.sqrt(total)

    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        candidates = candidates.sort_values("_c")       # equal scores rank by key
        q, c = stack(queries["_v"], dim), stack(candidates["_v"], dim)
        if len(q) == 0 or len(c) == 0:
            i = j = np.zeros(0, int)
        else:
            rough = unit(q) @ unit(c).T
            last = max(0, len(c) - k)
            i, j = np.nonzero(rough >= np.partition(rough, last, axis=1)[:, last, None] - ROUNDING)
        similarity = np.zeros(len(i))
        for x, y in zip(q.T, c.T):
            similarity += x[i] * y[j]
        similarity /= norms(c)[j] * norms(q)[i]
        order = np.lexsort((j, -similarity, i))
        i, j, similarity = i[order], j[order], similarity[order]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        found = candidates[["_c", *carry]].iloc[j[best]].reset_index(drop=True)
        return found.assign(_q=queries["_q"].to_numpy()[i[best]], similarity=similarity[best])
    return run


def knn_join(queries: DataFrame, candidates: DataFrame, k: int, *, dim: int,
             qid: str = "qid", cid: str = "cid", vec: str = "vec",
             carry: tuple = (), block: int = DEFAULT_BLOCK) -> DataFrame:
    """Exact cosine top-``k`` candidates per query.

    ``queries`` has ``(qid, vec)``, ``candidates`` ``(cid, vec, *carry)``;
    vectors must be valid (finite, ``dim`` long, nonzero norm), keys unique and
    not NULL.  Returns ``(qid, rank, cid, similarity, *carry)``, ties broken by
    smaller ``cid``.
    """
    q = queries.select(F.col(qid).alias("_q"), F.col(vec).alias("_v"))
    c = cut_lineage(candidates.select(F.col(cid).alias("_c"), F.col(vec).alias("_v"), *carry))
    # A cell holds about a quarter of a block, or more where MAX_PIVOTS are too few.
    n_pivots = min(MAX_PIVOTS, max(1, NEAREST // k), _blocks(4 * c.count(), block))
    pivots = _pivots(c, "_c", n_pivots)
    if len(pivots) == 0:
        return (q.join(c.drop("_v"), F.lit(False)).select(
            F.col("_q").alias(qid), F.lit(0).alias("rank"), F.col("_c").alias(cid),
            F.lit(0.0).alias("similarity"), *carry))
    placed = cut_lineage(c.mapInPandas(_homes(pivots, dim), T.StructType(
        [*c.schema, T.StructField("_cell", T.IntegerType()), T.StructField("_far", T.DoubleType())])))
    closest = Window.partitionBy("_cell").orderBy("_far")
    near = (placed.select("_cell", "_far", F.row_number().over(closest).alias("_n")).where(F.col("_n") <= k)
            .toPandas())                                # at most NEAREST rows
    radius = np.full(len(pivots), -np.inf)              # that of an empty cell
    for r in placed.groupBy("_cell").agg(F.max("_far").alias("far")).collect():
        radius[r["_cell"]] = r["far"]
    visits = cut_lineage(q.mapInPandas(_visits(pivots, near, radius, k, dim), T.StructType(
        [*q.schema, T.StructField("_cells", T.ArrayType(T.IntegerType()))]))
    ).select("_q", "_v", F.explode("_cells").alias("_cell"))

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("_cell").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))

    blocks = F.broadcast(parts(visits, "_qs").join(parts(placed, "_cs"), "_cell"))      # one row per cell
    every = {n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)) for n in ("_qs", "_cs")}
    left = visits.join(blocks, "_cell").select(
        "_q", "_v", "_cell", F.pmod(F.xxhash64("_q"), "_qs").cast("int").alias("_a"), every["_cs"].alias("_b"))
    right = placed.join(blocks, "_cell").select(
        "_c", "_v", *carry, "_cell", every["_qs"].alias("_a"), F.pmod(F.xxhash64("_c"), "_cs").cast("int").alias("_b"))
    place = ["_cell", "_a", "_b"]
    found = left.groupBy(*place).cogroup(right.groupBy(*place)).applyInPandas(
        _nearest(k, dim, carry), T.StructType([c.schema["_c"], *(c.schema[x] for x in carry), q.schema["_q"],
                                               T.StructField("similarity", T.DoubleType())]))
    best = Window.partitionBy("_q").orderBy(F.desc("similarity"), "_c")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("_q").alias(qid), "rank", F.col("_c").alias(cid), "similarity", *carry))


def matrix(column, dim: int) -> np.ndarray:
    """An Arrow column of vectors as rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def _cells(units: np.ndarray, pivots: np.ndarray, reach: float):
    """Each vector's own cell, and which earlier cells may hold one within ``reach``."""
    near = units @ pivots.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (pivots @ pivots.T)))
    over = near[np.arange(len(near)), home][:, None] - near     # distance to the plane, times apart
    visits = over <= (reach + ROUNDING) * apart[home] + ROUNDING
    return home, visits & (np.arange(len(pivots)) < home[:, None])


def _far_pivots(sample: np.ndarray, most: int, n: int, reach: float, block: int) -> np.ndarray:
    """Vectors of the sample that lie far from each other, as many as make comparing
    ``n`` rows like it cheapest."""
    chosen, near = [0], sample @ sample[0]
    while len(chosen) < min(most, len(sample)):
        chosen.append(int(near.argmin()))
        near = np.maximum(near, sample @ sample[chosen[-1]])
    counts, costs = [min(1 << i, len(chosen)) for i in range(len(chosen).bit_length() + 1)], []
    for count in counts:
        home, visits = _cells(sample, sample[chosen[:count]], reach)
        own, guests = (x * (n / len(sample)) for x in (np.bincount(home, minlength=count), visits.sum(axis=0)))
        sent = own * np.ceil((own + guests) / block) + guests * np.ceil(own / block)
        costs.append((MOVE * sent + own * (own / 2 + guests)).sum())
    return sample[chosen[:counts[int(np.argmin(costs))]]]


def _placed(pivots: np.ndarray, reach: float, dim: int):
    """The task that lists the cells of each vector, its own first."""
    def run(batches):
        step = max(1, SCORES // 4 // len(pivots))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                home, visits = _cells(_unit(matrix(part.column(1), dim)), pivots, reach)
                cells = [[h, *np.flatnonzero(v).tolist()] for h, v in zip(home.tolist(), visits)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cells, pa.list_(pa.int32()))],
                                                 ["_id", "_v", "_cells"])
    return run


def _alike(threshold: float, dim: int):
    """The task that compares two blocks, or one with itself."""
    def run(batches):
        table = pa.Table.from_batches(batches)
        ids, first = table["_id"].combine_chunks(), table["_first"].to_numpy()
        rows = matrix(table["_v"], dim)
        norms = np.zeros(len(rows))
        for x in rows.T:
            norms += x * x
        norms = np.sqrt(norms)
        units = (rows / norms[:, None]).astype(np.float32)
        itself = table["_a"][0] == table["_b"][0]
        left = np.flatnonzero(first)
        right = left if itself else np.flatnonzero(~first)
        others, step = units[right], max(1, SCORES // max(1, len(right)))
        for start in range(0, len(left), step):
            skip = start if itself else 0
            i, j = np.nonzero(units[left[start:start + step]] @ others[skip:].T >= threshold - FLOAT_ERROR)
            if itself:
                i, j = i[i < j], j[i < j]
            i, j = left[start + i], right[skip + j]
            similarity = np.zeros(len(i))
            for x in rows.T:
                similarity += x[i] * x[j]
            similarity /= norms[i] * norms[j]
            keep = similarity >= threshold
            a, b = ids.take(pa.array(i[keep])), ids.take(pa.array(j[keep]))
            ordered = pc.less(a, b)
            yield pa.RecordBatch.from_arrays(
                [pc.if_else(ordered, a, b), pc.if_else(ordered, b, a), pa.array(similarity[keep])],
                ["a", "b", "similarity"])
    return run


def similar_pairs(vectors: DataFrame, threshold: float, *, dim: int, id_col: str = "pk",
                  vec: str = "embedding", n_pivots: int = PAIR_PIVOTS, block: int = PAIR_BLOCK,
                  seed: int = 42) -> DataFrame:
    """All pairs ``(id_a < id_b)`` with cosine similarity >= ``threshold``.

    ``vectors`` must hold valid vectors with nonzero norm and unique ids.  At most
    ``n_pivots`` cells are made, fewer where that sends fewer copies of rows.
    """
    if not -1.0 <= threshold <= 1.0:
        raise ValueError("threshold must lie in [-1, 1]")
    reach = math.sqrt(max(0.0, 2.0 - 2.0 * threshold))
    base = cut_lineage(vectors.select(F.col(id_col).alias("_id"), F.col(vec).alias("_v")))
    kind = base.schema["_id"].dataType
    sample = _pivots(base, "_id", SAMPLE, seed)
    if len(sample) == 0:
        return base.select(F.col("_id").alias(f"{id_col}_a"), F.col("_id").alias(f"{id_col}_b"),
                           F.lit(0.0).alias("similarity"))
    pivots = _far_pivots(sample, n_pivots, base.count(), reach, block)
    placed = base.mapInArrow(_placed(pivots, reach, dim), T.StructType(
        [*base.schema, T.StructField("_cells", T.ArrayType(T.IntegerType()))]))
    # Own rows fill the blocks 0 to _own - 1 of a cell, visitors those after them.
    blocks = F.broadcast(placed.select(F.posexplode("_cells").alias("_n", "_cell")).groupBy("_cell").agg(
        F.ceil(F.count_if(F.col("_n") == 0) / block).cast("int").alias("_own"),
        F.ceil(F.count_if(F.col("_n") > 0) / block).cast("int").alias("_guests")).where("_own > 0"))
    mine = F.when(F.col("_n") == 0, F.pmod(F.xxhash64("_id"), "_own")).otherwise(
        F.col("_own") + F.pmod(F.xxhash64("_id"), "_guests")).cast("int")
    last = F.when(F.col("_n") == 0, F.col("_own") + F.col("_guests")).otherwise(F.col("_own")) - 1
    sent = (placed.select("_id", "_v", F.posexplode("_cells").alias("_n", "_cell")).join(blocks, "_cell")
            .select("_id", "_v", "_cell", mine.alias("_mine"), F.explode(F.sequence(F.lit(0), last)).alias("_other"))
            .select("_id", "_v", "_cell", F.least("_mine", "_other").alias("_a"),
                    F.greatest("_mine", "_other").alias("_b"), (F.col("_mine") <= F.col("_other")).alias("_first")))
    compare = _alike(threshold, dim)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from compare(batches)

    found = sent.groupBy("_cell", "_a", "_b").applyInArrow(pairs, T.StructType(
        [T.StructField("a", kind), T.StructField("b", kind), T.StructField("similarity", T.DoubleType())]))
    return found.select(F.col("a").alias(f"{id_col}_a"), F.col("b").alias(f"{id_col}_b"), "similarity")
