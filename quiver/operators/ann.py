"""Approximate cosine search with an inverted-file (IVF) index.

The index partitions unit-normalised vectors into ``n_lists`` lists around
k-means centroids and stores one folder per list, to be built once and searched
often.  A query scores only the rows of its ``n_probe`` nearest lists, and lists
that no query needs are not read, so the work per query falls to roughly
``n_probe / n_lists`` of an exact scan, at the price of recall.  Returned
similarities are exact for the rows returned.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions import vectors as V
from ..session import cut_lineage


@dataclass
class IvfIndex:
    centroids: np.ndarray          # (n_lists, dim), unit length
    rows: DataFrame                # stored rows with their list id in ``_list``


def _unit_rows(vec: str):
    v = F.col(vec)
    norm = F.sqrt(F.aggregate(F.transform(v, lambda x: x.cast("double") * x.cast("double")),
                              F.lit(0.0), lambda s, x: s + x))
    return F.transform(v, lambda x: x.cast("double") / norm)


def build_index(rows: DataFrame, path: str, *, vec: str = "embedding", dim: int = 64, n_lists: int = 48,
                seed: int = 42, iterations: int = 10) -> IvfIndex:
    """Cluster unit vectors into ``n_lists`` lists (a few Lloyd iterations
    from k-means|| seeds) and store each row in its nearest list under ``path``,
    which must not exist yet."""
    from .kmeans import assign, lloyd, prepare, seed_centroids
    unit = cut_lineage(rows.withColumn("_u", _unit_rows(vec)))
    data = prepare(unit, "_u")
    cent, _ = lloyd(data, seed_centroids(data, n_lists, seed), dim, passes=iterations)
    cent = cent / np.maximum(np.linalg.norm(cent, axis=1, keepdims=True), 1e-300)
    # Nearest centroid in Euclidean distance of unit vectors = highest cosine.
    tagged = assign(unit.select(*[c for c in rows.columns], "_u"), cent, vec="_u", dim=dim, out="_list")
    # Whole rows are dealt by list and vector, so a large list is written by several tasks.
    (tagged.drop("_u").repartitionByRange("_list", F.xxhash64(vec)).write.partitionBy("_list")
     .parquet(f"{path}/rows"))
    spark = rows.sparkSession
    spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(cent)], "list int, centroid array<double>") \
        .write.parquet(f"{path}/centroids")
    return load_index(spark, path)


def load_index(spark: SparkSession, path: str) -> IvfIndex:
    """The index stored under ``path``."""
    centroids = spark.read.parquet(f"{path}/centroids").orderBy("list").collect()       # one row per list
    return IvfIndex(np.array([c["centroid"] for c in centroids]), spark.read.parquet(f"{path}/rows"))


def search(index: IvfIndex, queries: Sequence[tuple], *, vec: str = "embedding", id_col: str = "pk",
           n_probe: int = 8, depth: int = 10) -> DataFrame:
    """Top-k cosine rows per query among the query's nearest lists: at least
    ``n_probe`` of them, and as many as hold ``depth`` times k rows.

    ``queries`` is a bounded list of ``(query_id, vector, k)``.  Returns
    ``(probe_id, rank, pk, similarity)``.
    """
    if not queries:
        return index.rows.sparkSession.createDataFrame(
            [], f"probe_id long, rank int, {id_col} {index.rows.schema[id_col].dataType.simpleString()}, similarity double")
    entries, needed = [], set()
    sizes = np.zeros(len(index.centroids), np.int64)
    for row in index.rows.groupBy("_list").count().collect():      # one row per list
        sizes[row["_list"]] = row["count"]
    unrolled = V.prefer_unrolled(index.rows)
    for qid, qv, k in queries:
        q = np.asarray(qv, dtype=np.float64)
        near = np.argsort(-(index.centroids @ (q / np.linalg.norm(q))))
        enough = np.searchsorted(np.cumsum(sizes[near]), depth * k) + 1
        near = [int(x) for x in near[:max(n_probe, enough)]]
        needed.update(near)
        score = F.when(F.col("_list").isin(near),
                       V.dense_cosine(vec, [float(x) for x in q], unrolled))
        entries.append(F.when(score.isNotNull(), F.struct(F.lit(int(qid)).cast("bigint").alias("qid"),
                                                          score.alias("s"))))
    pairs = index.rows.where(F.col("_list").isin(sorted(needed))).select(id_col, F.explode(F.filter(F.array(*entries), lambda e: e.isNotNull())).alias("_h"))
    pairs = pairs.select(F.col("_h.qid").alias("probe_id"), id_col, F.col("_h.s").alias("similarity"))
    k_max = max(k for _, _, k in queries)
    ks = F.create_map(*[x for qid, _, k in queries for x in (F.lit(int(qid)).cast("bigint"), F.lit(int(k)))])
    w = Window.partitionBy("probe_id").orderBy(F.col("similarity").desc(), F.col(id_col).asc())
    ranked = pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k_max)
    return ranked.where(F.col("rank") <= F.element_at(ks, F.col("probe_id"))).select(
        "probe_id", "rank", id_col, "similarity")
