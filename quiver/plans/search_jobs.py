"""Search jobs over a table folder: single requests, batches, scores.

Each job reads its query vector from the request table (``probes``), scans
the insert log (or the current rows) once and returns the ranked hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..functions import vectors as V
from ..operators import ingest
from ..operators import search as S
from ..operators.batch_scoring import batch_search
from ..operators.hybrid import hybrid_search as fused_search
from ..operators.sparse_links import most_similar_terms
from ..session import cut_lineage
from .common import current_rows, request, schema_of, tables

OUT = ("rank", "pk", "timestamp")
DIM = 64
BIN_BYTES = 16


def _single(spark, folder, probe_id, *, family, search_type=None, k=None, radius=None,
            threshold="default", candidates=None) -> DataFrame:
    t = tables(spark, folder)
    r = request(t, probe_id)
    df = t.insert_log if candidates is None else candidates(t)
    query = {"dense": r.dense, "binary": r.bits, "sparse": r.terms}[family]
    col = {"dense": "embedding", "binary": "bin_code", "sparse": "terms"}[family]
    res = S.search(df, query, metric=r.metric, search_type=search_type or r.search_type,
                   k=k if k is not None else r.k,
                   radius=radius if radius is not None else r.radius,
                   threshold=threshold, vector_col=col, keep_columns=False)
    return res.select(*OUT, S.SCORE_NAMES[r.metric])


# Dense vectors ---------------------------------------------------------------

def knn_dense_cosine(spark: SparkSession, folder: str, probe_id: int = 1) -> DataFrame:
    """The request's k rows most cosine-similar to its dense vector (>= 0.0)."""
    return _single(spark, folder, probe_id, family="dense")


def knn_dense_l2(spark: SparkSession, folder: str, probe_id: int = 2,
                 max_distance: float = 100.0) -> DataFrame:
    """The request's k rows nearest in Euclidean distance (<= max_distance)."""
    return _single(spark, folder, probe_id, family="dense", threshold=max_distance)


def knn_dense_ip(spark: SparkSession, folder: str, probe_id: int = 3) -> DataFrame:
    """The request's k rows with the highest inner product (>= 0.0)."""
    return _single(spark, folder, probe_id, family="dense")


def range_dense_cosine(spark: SparkSession, folder: str, probe_id: int = 6) -> DataFrame:
    """Rows with cosine similarity >= 1 - radius, best first, capped at k."""
    return _single(spark, folder, probe_id, family="dense")


def range_dense_l2(spark: SparkSession, folder: str, probe_id: int = 7) -> DataFrame:
    """Rows within a Euclidean radius, nearest first, capped at k."""
    return _single(spark, folder, probe_id, family="dense")


def range_dense_ip(spark: SparkSession, folder: str, probe_id: int = 8) -> DataFrame:
    """Rows whose inner product reaches the radius, highest first, capped at k."""
    return _single(spark, folder, probe_id, family="dense")


def knn_threshold(spark: SparkSession, folder: str, probe_id: int = 11,
                  threshold: float = 0.8) -> DataFrame:
    """Cosine KNN that keeps only similarities >= threshold (may return < k)."""
    return _single(spark, folder, probe_id, family="dense", threshold=threshold)


# Binary codes ---------------------------------------------------------------

def knn_binary_hamming(spark: SparkSession, folder: str, probe_id: int = 4) -> DataFrame:
    """The k codes differing from the request's code in the fewest bits."""
    return _single(spark, folder, probe_id, family="binary")


def knn_binary_jaccard(spark: SparkSession, folder: str, probe_id: int = 5) -> DataFrame:
    """The k codes closest in Jaccard distance over set bits."""
    return _single(spark, folder, probe_id, family="binary")


def range_binary_hamming(spark: SparkSession, folder: str, probe_id: int = 9) -> DataFrame:
    """Codes within r differing bits, nearest first, capped at k."""
    return _single(spark, folder, probe_id, family="binary")


def range_binary_jaccard(spark: SparkSession, folder: str, probe_id: int = 10) -> DataFrame:
    """Codes within a Jaccard radius, nearest first, capped at k."""
    return _single(spark, folder, probe_id, family="binary")


# Sparse term vectors ---------------------------------------------------------

def knn_sparse_cosine(spark: SparkSession, folder: str, probe_id: int = 11, k: int = 10) -> DataFrame:
    """The k term vectors most cosine-similar to the request's terms."""
    return _single(spark, folder, probe_id, family="sparse", search_type="KNN", k=k)


def knn_sparse_l2(spark: SparkSession, folder: str, probe_id: int = 12, k: int = 5,
                  max_distance: float = 1000.0) -> DataFrame:
    """The k term vectors nearest in Euclidean distance over the index union."""
    return _single(spark, folder, probe_id, family="sparse", search_type="KNN", k=k,
                   threshold=max_distance)


def knn_sparse_ip(spark: SparkSession, folder: str, probe_id: int = 13, k: int = 5) -> DataFrame:
    """The k term vectors with the highest sparse inner product."""
    return _single(spark, folder, probe_id, family="sparse", search_type="KNN", k=k)


def range_sparse_cosine(spark: SparkSession, folder: str, probe_id: int = 16,
                        radius: float = 0.9, k: int = 100) -> DataFrame:
    """Term vectors with sparse cosine >= 1 - radius, capped at k."""
    return _single(spark, folder, probe_id, family="sparse", search_type="RANGE", k=k, radius=radius)


def range_sparse_l2(spark: SparkSession, folder: str, probe_id: int = 17,
                    radius: float = 2.4, k: int = 100) -> DataFrame:
    """Term vectors within a Euclidean radius, capped at k."""
    return _single(spark, folder, probe_id, family="sparse", search_type="RANGE", k=k, radius=radius)


def range_sparse_ip(spark: SparkSession, folder: str, probe_id: int = 18) -> DataFrame:
    """Term vectors whose sparse inner product reaches the radius, capped at k."""
    return _single(spark, folder, probe_id, family="sparse", search_type="RANGE")


# Scores, counts, batches -------------------------------------------------------

def score_dense_metrics(spark: SparkSession, folder: str, probe_id: int = 1) -> DataFrame:
    """Inner product, distance and cosine of every stored row (no cut-off)."""
    t = tables(spark, folder)
    q = [float(x) for x in request(t, probe_id).dense]
    rows = t.insert_log
    u = V.prefer_unrolled(rows)
    return rows.select("pk", "timestamp",
                       V.dense_ip("embedding", q, u).alias("inner_product"),
                       V.dense_l2("embedding", q, u).alias("distance"),
                       V.dense_cosine("embedding", q, u).alias("similarity"))


def score_binary_sparse_metrics(spark: SparkSession, folder: str, bits_probe: int = 4,
                                terms_probe: int = 11) -> DataFrame:
    """Hamming / Jaccard of every code and sparse IP / L2 / cosine of every
    term vector against the requests' query vectors."""
    t = tables(spark, folder)
    code = V.code_to_bytes(request(t, bits_probe).bits)
    terms = {int(k): float(v) for k, v in request(t, terms_probe).terms.items()}
    return t.insert_log.select("pk", "timestamp",
                               V.hamming("bin_code", code).alias("hamming_distance"),
                               V.jaccard("bin_code", code).alias("jaccard_distance"),
                               V.sparse_ip("terms", terms).alias("sparse_ip"),
                               V.sparse_l2("terms", terms).alias("sparse_l2"),
                               V.sparse_cosine("terms", terms).alias("sparse_cosine"))


def range_hit_count(spark: SparkSession, folder: str) -> DataFrame:
    """Uncapped hit count and returned count of every dense RANGE request,
    all requests scored in one scan."""
    from ..operators.batch_scoring import count_range_hits
    t = tables(spark, folder)
    reqs = S.collect_requests(t.probes.where(
        (F.col("search_type") == "RANGE") & F.col("metric").isin("COSINE", "L2", "IP")))
    if not reqs:
        return spark.createDataFrame([], "probe_id bigint, metric string, hit_count bigint, returned_count bigint")
    return count_range_hits(t.insert_log, reqs)


def filtered_knn(spark: SparkSession, folder: str, max_distance: float = 100.0) -> DataFrame:
    """Every dense KNN request that names a category, searched within that
    category, all in one scan."""
    t = tables(spark, folder)
    reqs = S.collect_requests(t.probes.where(
        (F.col("search_type") == "KNN") & F.col("metric").isin("COSINE", "L2", "IP")
        & F.col("category").isNotNull()))
    res = batch_search(t.insert_log, reqs, id_cols=("pk", "timestamp"),
                         knn_distance_threshold=max_distance)
    return res.select("probe_id", "rank", "pk", "timestamp", "score")


def batch_probe_search(spark: SparkSession, folder: str, max_distance: float = 100.0) -> DataFrame:
    """Every request of the request table against the current rows, each by
    its own type, metric, k, radius and category filter."""
    t = tables(spark, folder)
    reqs = S.collect_requests(t.probes)
    return batch_search(current_rows(t), reqs, id_cols=("pk",),
                          knn_distance_threshold=max_distance)


def search_live_snapshot(spark: SparkSession, folder: str, probe_id: int = 1) -> DataFrame:
    """Cosine KNN over the current rows only (one row per key)."""
    t = tables(spark, folder)
    r = request(t, probe_id)
    res = S.search(current_rows(t), r.dense, metric="COSINE", search_type="KNN", k=r.k,
                   vector_col="embedding", id_cols=("pk",), score_col="similarity")
    return res.select("rank", "pk", "timestamp", "similarity")


def top_k_per_category(spark: SparkSession, folder: str, probe_id: int = 1, k: int = 3) -> DataFrame:
    """The k most cosine-similar current rows within each category value."""
    from pyspark.sql import Window
    t = tables(spark, folder)
    q = [float(x) for x in request(t, probe_id).dense]
    live = current_rows(t)
    rows = live.select("pk", "category", V.dense_cosine("embedding", q, V.prefer_unrolled(live)).alias("similarity"))
    w = Window.partitionBy("category").orderBy(F.col("similarity").desc(), F.col("pk").asc())
    return (rows.where(F.col("similarity").isNotNull())
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category", "rank", "pk", "similarity"))


def hybrid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Every KNN request by its dense vector and its terms together, over the
    current rows, with a row's position in both rankings."""
    t = tables(spark, folder)
    requests = S.collect_requests(t.probes.where("search_type = 'KNN'"))
    rows = cut_lineage(current_rows(t).select("pk", "category", "embedding", "terms"))
    return fused_search(rows, requests)


def binary_code_recall(spark: SparkSession, folder: str, max_bytes: int = 8) -> DataFrame:
    """How many of each KNN request's true neighbours its one-bit codes find, for
    every code length up to ``max_bytes``."""
    t = tables(spark, folder)
    probes = t.probes.where("search_type = 'KNN'")
    asked = S.collect_requests(probes)
    rows = cut_lineage(current_rows(t).where(V.dense_norm("embedding", DIM) > 0).select(
        "pk", "category", "embedding", V.sign_code("embedding", max_bytes).alias("code")))
    codes = {r.probe_id: r.code for r in probes.select("probe_id", V.sign_code("dense", max_bytes).alias("code")).collect()}
    # Requests of all lengths share one scan; each compares its leading bytes.
    lengths = range(1, max_bytes + 1)
    coded = [S.Request(r.request_id * max_bytes + n - 1, "KNN", "HAMMING", r.k, bits=codes[r.request_id], code_bytes=n)
             for r in asked for n in lengths]
    exact = [S.Request(r.request_id, "KNN", "COSINE", r.k, dense=r.dense, threshold=None) for r in asked]
    true = batch_search(rows, exact, binary_col=None).select("probe_id", "pk")
    found = batch_search(rows, coded, dense_col=None, binary_col="code", code_bytes=max_bytes).select(
        F.expr(f"probe_id div {max_bytes}").alias("probe_id"),
        (F.col("probe_id") % max_bytes + 1).cast("int").alias("code_bytes"), "pk")
    every = probes.select("probe_id", F.explode(F.array(*map(F.lit, lengths))).alias("code_bytes"))
    both = found.join(true, ["probe_id", "pk"]).groupBy("probe_id", "code_bytes").agg(F.count("*").alias("hits"))
    n_true = true.groupBy("probe_id").agg(F.count("*").alias("n_true"))
    n_found = F.coalesce("hits", F.lit(0)).cast("bigint")
    return (every.join(both, ["probe_id", "code_bytes"], "left").join(n_true, "probe_id", "left")
            .select("probe_id", "code_bytes", n_found.alias("n_found"), (n_found / F.col("n_true")).alias("recall")))


def link_new_rows(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every accepted landed line, the k other current rows whose sparse terms
    are most similar to its own."""
    t = tables(spark, folder)
    landed = ingest.accepted_lines(ingest.checked_once(t.ingest_lines, ingest.Limits.from_schema(schema_of(t))))
    return most_similar_terms(landed, current_rows(t), k, id_cols=("file_name", "line_no"))
