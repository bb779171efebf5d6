"""Exact nearest-neighbour and range search over a collection's rows.

One entry point, :func:`search`, handles the three vector families:

=========  ==================  ==============  =========  ===========================
metric     vector column type  score column    best is    RANGE hit
=========  ==================  ==============  =========  ===========================
COSINE     array / map         similarity      highest    score >= 1.0 - radius
IP         array / map         inner_product   highest    score >= radius
L2         array / map         distance        lowest     score <= radius
HAMMING    binary              hamming_distance lowest    score <= radius
JACCARD    binary              jaccard_distance lowest    score <= radius
=========  ==================  ==============  =========  ===========================

KNN keeps rows whose score passes ``threshold`` (default 0.0 for COSINE / IP,
no cut-off for distances) and returns the best ``k``.  RANGE keeps the hits
within ``radius`` and returns at most ``k`` of them, best first.  Ties break on
the id columns ascending.  Single-query search plans as
``Scan -> Project(score) -> TakeOrderedAndProject -> Filter``: every task keeps
its local best ``k`` and only those reach the final merge, so there is no
shuffle of the table.

Many requests at once go through :mod:`quiver.operators.batch_scoring`,
which scores a bounded request set in one scan with a vectorised partial
top-k per task.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Mapping, Optional, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ..functions import vectors as V

HIGHER_IS_BETTER = {"COSINE": True, "IP": True, "L2": False, "HAMMING": False, "JACCARD": False}
SCORE_NAMES = {"COSINE": "similarity", "IP": "inner_product", "L2": "distance",
               "HAMMING": "hamming_distance", "JACCARD": "jaccard_distance"}

# Upper bound on queries scored together in one scan; each query adds one
# score expression per row, so the set must stay small and is checked.
MAX_BATCH_QUERIES = 4096


def metric_family(metric: str, column_type: T.DataType) -> str:
    metric = metric.upper()
    if metric not in HIGHER_IS_BETTER:
        raise ValueError(f"unknown metric {metric!r}")
    if isinstance(column_type, T.BinaryType):
        family = "binary"
    elif isinstance(column_type, T.MapType):
        family = "sparse"
    elif isinstance(column_type, T.ArrayType):
        family = "binary" if isinstance(column_type.elementType, T.ByteType) else "dense"
    else:
        raise TypeError(f"column type {column_type.simpleString()} is not a vector")
    if (family == "binary") != (metric in ("HAMMING", "JACCARD")):
        raise ValueError(f"metric {metric} does not fit a {family} vector column")
    return family


def score_column(metric: str, family: str, vector_col, query, unrolled: bool = False) -> Column:
    """Score expression for one query vector (``unrolled=False`` gives the
    compact dense form, for projections holding many scores)."""
    metric = metric.upper()
    if family == "dense":
        q = [float(x) for x in query]
        fn = {"COSINE": V.dense_cosine, "IP": V.dense_ip, "L2": V.dense_l2}[metric]
        return fn(vector_col, q, unrolled)
    if family == "sparse":
        q = {int(k): float(v) for k, v in dict(query).items()}
        return {"COSINE": V.sparse_cosine, "IP": V.sparse_ip, "L2": V.sparse_l2}[metric](vector_col, q)
    code = V.code_to_bytes(query)
    return {"HAMMING": V.hamming, "JACCARD": V.jaccard}[metric](vector_col, code)


def default_threshold(metric: str) -> Optional[float]:
    """KNN cut-off when none is given: drop negative similarities only."""
    return 0.0 if HIGHER_IS_BETTER[metric.upper()] else None


def passes(metric: str, search_type: str, score: Column, threshold=None, radius=None) -> Column:
    """Qualification predicate; a NULL score never qualifies."""
    metric, search_type = metric.upper(), search_type.upper()
    higher = HIGHER_IS_BETTER[metric]
    if search_type == "RANGE":
        if radius is None:
            # A range request with no radius states no bound: nothing is a hit.
            return F.lit(False)
        bound = (1.0 - float(radius)) if metric == "COSINE" else float(radius)
    elif search_type == "KNN":
        bound = threshold
    else:
        raise ValueError(f"unknown search type {search_type!r}")
    cond = score.isNotNull()
    if bound is not None:
        cond = cond & ((score >= F.lit(float(bound))) if higher else (score <= F.lit(float(bound))))
    return cond


def order_columns(metric: str, score: str, id_cols: Sequence[str]) -> list:
    primary = F.col(score).desc_nulls_last() if HIGHER_IS_BETTER[metric.upper()] \
        else F.col(score).asc_nulls_last()
    return [primary] + [F.col(c).asc_nulls_last() for c in id_cols]


def search(df: DataFrame, query, *, metric: str, search_type: str = "KNN",
           k: Optional[int] = 10, radius: Optional[float] = None,
           threshold: Optional[float] = "default", vector_col: str = "embedding",
           id_cols: Sequence[str] = ("pk", "timestamp"), score_col: Optional[str] = None,
           rank_col: Optional[str] = "rank", keep_columns: bool = True) -> DataFrame:
    """Exact KNN or RANGE search of ``query`` against ``df[vector_col]``.

    Returns the qualifying rows, best first, with a ``score_col`` (default per
    metric) and, when ``k`` is given, a 1-based ``rank_col``.  Invalid vectors
    score NULL and never qualify.  ``threshold`` applies to KNN only.
    """
    metric, search_type = metric.upper(), search_type.upper()
    if k is not None and int(k) < 1:
        raise ValueError("k must be at least 1")
    if search_type == "KNN" and k is None:
        raise ValueError("KNN search needs k")
    family = metric_family(metric, df.schema[vector_col].dataType)
    score_col = score_col or SCORE_NAMES[metric]
    if score_col in df.columns:
        raise ValueError(f"column {score_col!r} already exists")
    if threshold == "default":
        threshold = default_threshold(metric)
    base = df if keep_columns else df.select(*id_cols, vector_col)
    unrolled = family == "dense" and V.prefer_unrolled(df)
    vector = V.code_column(vector_col, df.schema[vector_col].dataType) if family == "binary" else vector_col
    scored = base.withColumn(score_col, score_column(metric, family, vector, query, unrolled))
    keep = passes(metric, search_type, F.col(score_col), threshold, radius)
    order = order_columns(metric, score_col, id_cols)
    if k is None:
        return scored.where(keep).orderBy(*order)
    # The cut-off is monotone in the order and NULL scores sort last, so
    # qualifying rows are a prefix of the order: cutting after the limit
    # gives the same rows and computes each score once (a filter placed
    # before the sort would inline the score expression a second time).
    top = scored.orderBy(*order).limit(int(k)).where(keep)
    if rank_col is None:
        return top
    # Ranking k rows: the window sees only the limited result.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def count_hits(df: DataFrame, query, *, metric: str, radius: float,
               vector_col: str = "embedding") -> DataFrame:
    """Number of RANGE hits (uncapped), one row ``hit_count``."""
    family = metric_family(metric, df.schema[vector_col].dataType)
    score = score_column(metric, family, vector_col, query)
    return df.where(passes(metric, "RANGE", score, radius=radius)).agg(
        F.count(F.lit(1)).alias("hit_count"))


@dataclass(frozen=True)
class Request:
    """One search request of a batch."""
    request_id: int
    search_type: str
    metric: str
    k: int
    radius: Optional[float] = None
    category: Optional[str] = None
    dense: Optional[Sequence[float]] = None
    bits: Optional[bytes] = None
    terms: Optional[Mapping[int, float]] = None
    threshold: Optional[float] = "default"
    code_bytes: Optional[int] = None        # leading bytes of a binary code to compare; None = all


def requests_from_rows(rows) -> list:
    out = []
    for r in rows:
        d = r.asDict()
        radius = d.get("radius")
        if radius is not None and radius != radius:
            radius = None
        out.append(Request(int(d["probe_id"]), d["search_type"].upper(), d["metric"].upper(),
                           int(d["k"]), radius, d.get("category"), d.get("dense"),
                           d.get("bits"), d.get("terms")))
    return out


def collect_requests(probes: DataFrame, limit: int = MAX_BATCH_QUERIES) -> list:
    """Bring a bounded request table to the driver (size is checked first)."""
    rows = probes.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"a batch holds at most {limit} requests; split the request table")
    return requests_from_rows(rows)
