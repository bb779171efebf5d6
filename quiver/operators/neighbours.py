"""The nearest neighbours of every row among all others, by a search of few cells.

1. Rows belong to the cell of their nearest centre; the centres come from k-means
   on a sample.  A cell holds about ``cell`` rows, however large the table is.
2. A few hundred rows are compared with the whole table.  They show how many of the
   cells nearest to a row hold the wanted share of its true neighbours.
3. Every row visits that many cells and is compared with all rows there.  Cells and
   their visitors are split into blocks, and a task compares two blocks.

Lists are approximate: a row may miss a few true neighbours.  Similarities are exact.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window, functions as F, types as T

from ..functions.vectors import dense_is_valid, dense_sq_norm_raw
from ..session import cut_lineage
from .similarity import matrix

CELL = 1 << 16          # rows of a cell, and rows of it that travel together
VISITORS = 1 << 17      # visitors of a cell that travel together, at most
MAX_CELLS = 4096
PER_CELL = 200          # sampled rows per cell for k-means
TRIED = 500             # rows that are compared with the whole table
SCORES = 1 << 22        # numbers that a task holds in one matrix
GROUP = 64              # candidates that are judged by their best one first
SPARE = 8               # candidates scored exactly beyond those wanted
DIGITS = 12             # equal vectors tie, whatever their place in a product


def _units(column, dim: int) -> np.ndarray:
    rows = matrix(column, dim)
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _best(queries: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """For each query the places of its ``count`` most similar rows, in any order.

    Rows are dealt into groups; the best ``count`` lie in the groups with the best
    members, so only these are looked at one by one.
    """
    scores = queries @ rows.T
    if count >= len(rows):
        return np.tile(np.arange(len(rows)), (len(queries), 1))
    groups = len(rows) // GROUP
    if groups <= count:
        return np.argpartition(scores, -count, axis=1)[:, -count:]
    whole = groups * GROUP
    top = scores[:, :whole].reshape(-1, GROUP, groups).max(axis=1)
    group = np.argpartition(top, -count, axis=1)[:, -count:]
    places = (group[:, :, None] + groups * np.arange(GROUP)).reshape(len(queries), -1)
    places = np.hstack([places, np.tile(np.arange(whole, len(rows)), (len(queries), 1))])
    found = np.argpartition(np.take_along_axis(scores, places, 1), -count, axis=1)[:, -count:]
    return np.take_along_axis(places, found, 1)


def _at_home(centres: np.ndarray, dim: int):
    """The task that finds the cell of each row."""
    def run(batches):
        step = max(1, SCORES // len(centres))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                home = (_units(part.column(1), dim) @ centres.T).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home, pa.int32())], ["key", "vector", "cell"])
    return run


def _tried(queries: np.ndarray, count: int, dim: int):
    """The task that finds the best rows of each batch for every tried query."""
    def run(batches):
        for batch in batches:
            if len(batch):
                rows, cells = _units(batch.column(0), dim), batch.column(1).to_numpy()
                places = _best(queries, rows, count)
                query = np.repeat(np.arange(len(queries)), places.shape[1])
                scores = np.einsum("ij,ij->i", queries[query], rows[places.ravel()])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query, pa.int32()), pa.array(cells[places.ravel()]), pa.array(scores)],
                    ["query", "cell", "similarity"])
    return run


def _visits(centres: np.ndarray, sizes: np.ndarray, probes: int, least: int, dim: int):
    """The task that lists the ``probes`` cells nearest to each row, and more until
    they hold ``least`` rows."""
    def run(batches):
        step = max(1, SCORES // len(centres))
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                order = np.argsort(-(_units(part.column(1), dim) @ centres.T), axis=1, kind="stable")
                held = np.cumsum(sizes[order], axis=1)
                count = np.maximum(probes, (held < least).sum(axis=1) + 1)
                cells = [row[:n].tolist() for row, n in zip(order, count)]
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array(cells, pa.list_(pa.int32()))],
                                                 ["key", "vector", "cells"])
    return run


def _nearest(k: int, dim: int):
    """The task that finds the best rows of one block for each row of another."""
    def run(visitors: pa.Table, rows: pa.Table) -> pa.Table:
        asked, held = visitors["key"].combine_chunks(), rows["key"].combine_chunks()
        found = [np.zeros(0, int)] * 2 + [np.zeros(0)]
        if len(asked) and len(held):
            queries, units = _units(visitors["vector"], dim), _units(rows["vector"], dim)
            both = pa.concat_arrays([asked, held]).dictionary_encode().indices.to_numpy()
            own, other = both[:len(asked)], both[len(asked):]
            rough, rough_units = queries.astype(np.float32), units.astype(np.float32)
            step, parts = max(1, SCORES // len(held)), []
            for start in range(0, len(asked), step):
                places = np.sort(_best(rough[start:start + step], rough_units, k + 1 + SPARE), axis=1)
                row = np.arange(start, start + len(places))
                scores = np.round(np.einsum("nd,nmd->nm", queries[row], units[places]), DIGITS)
                scores[own[row][:, None] == other[places]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                scores = np.take_along_axis(scores, best, 1)
                n, m = np.nonzero(scores > -np.inf)
                parts.append((row[n], np.take_along_axis(places, best, 1)[n, m], scores[n, m]))
            found = [np.concatenate(x) for x in zip(*parts)]
        return pa.table({"key": asked.take(pa.array(found[0])), "neighbour": held.take(pa.array(found[1])),
                         "similarity": found[2]})
    return run


def _centres(base: DataFrame, n: int, count: int, dim: int, seed: int) -> np.ndarray:
    if count == 1:
        return np.ones((1, dim))
    sample = base.sample(min(1.0, PER_CELL * count / n), seed).select(array_to_vector("vector").alias("features"))
    model = KMeans(k=count, maxIter=10, distanceMeasure="cosine", initMode="random", seed=seed).fit(sample)
    centres = np.array(model.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1)[:, None]


def _probes(placed: DataFrame, centres: np.ndarray, k: int, share: float, dim: int, seed: int) -> int:
    """How many cells hold ``share`` of the true neighbours of sampled rows."""
    tried = placed.orderBy(F.xxhash64("key", F.lit(seed)), "key").limit(TRIED).select("vector").collect()
    queries = np.array([r.vector for r in tried], float)
    queries /= np.linalg.norm(queries, axis=1)[:, None]
    # The row itself comes first.
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("similarity")))
    near = (placed.select("vector", "cell").mapInArrow(_tried(queries, k + 1, dim), "query int, cell int, similarity double")
            .withColumn("place", place).where(F.col("place").between(2, k + 1)).select("query", "cell").toPandas())
    order = np.argsort(-(queries @ centres.T), axis=1, kind="stable")
    needed = np.argsort(order, axis=1)[near["query"], near["cell"]] + 1
    return int(np.quantile(needed, share, method="higher"))


def neighbour_graph(rows: DataFrame, k: int = 5, *, key: str = "pk", vector: str = "embedding", dim: int = 64,
                    share: float = 0.95, cell: int = CELL, seed: int = 7) -> DataFrame:
    """``(key, rank, neighbour_<key>, similarity)``: ``k`` near neighbours of every
    row by cosine similarity, or all other rows if there are fewer.

    Rows without a valid vector, of finite elements and some length, or without a
    key take no part.  Keys are unique.  About ``share`` of the true neighbours are
    found, or more.
    """
    kind = rows.schema[key].dataType
    valid = F.col(key).isNotNull() & dense_is_valid(vector, dim) & (dense_sq_norm_raw(vector) > 0)
    base = cut_lineage(rows.where(valid).select(F.col(key).alias("key"), F.col(vector).alias("vector")))
    n, cores = base.count(), rows.sparkSession.sparkContext.defaultParallelism
    centres = _centres(base, n, min(MAX_CELLS, max(1, math.ceil(n / cell))), dim, seed)
    placed = base.mapInArrow(_at_home(centres, dim), T.StructType([*base.schema, T.StructField("cell", T.IntegerType())]))
    sizes = np.zeros(len(centres), np.int64)
    for r in placed.groupBy("cell").count().collect():
        sizes[r["cell"]] = r["count"]
    probes = 1 if len(centres) == 1 else _probes(placed, centres, k, share, dim, seed)
    visits = base.mapInArrow(_visits(centres, sizes, probes, min(n, k + 1), dim), T.StructType(
        [*base.schema, T.StructField("cells", T.ArrayType(T.IntegerType()))])).select(
        "key", "vector", F.explode("cells").alias("cell"))

    together = min(VISITORS, max(1024, n // cores))
    blocks = F.broadcast(
        visits.groupBy("cell").agg(F.ceil(F.count("*") / together).cast("int").alias("asked"))
        .join(placed.groupBy("cell").agg(F.ceil(F.count("*") / cell).cast("int").alias("held")), "cell"))

    def dealt(df: DataFrame, mine: str, other: str):
        return (df.join(blocks, "cell").select(
            "key", "vector", "cell", F.pmod(F.xxhash64("key"), mine).cast("int").alias(f"{mine}_block"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block"))
            .groupBy("cell", "asked_block", "held_block"))

    links = dealt(visits, "asked", "held").cogroup(dealt(placed, "held", "asked")).applyInArrow(
        _nearest(k, dim), T.StructType([T.StructField("key", kind), T.StructField("neighbour", kind),
                                        T.StructField("similarity", T.DoubleType())]))
    best_first = Window.partitionBy("key").orderBy(F.desc("similarity"), "neighbour")
    return links.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        F.col("key").alias(key), "rank", F.col("neighbour").alias(f"neighbour_{key}"), "similarity")
