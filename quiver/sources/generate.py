"""Seeded synthetic vectors with planted neighbours, generated by Spark.

Each value is a pure function of ``(seed, row id, position)`` through a hash
(the first 15 hex digits of an MD5 digest, read as a fraction of 16^15), so
any task can produce any row independently and the output does not depend on
partitioning.  The first ``m`` rows are near copies of a base vector, which
is also returned as the query, so a search should find them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

_SCALE = float(16 ** 15)


def _uniform(seed: int, *parts) -> Column:
    """Uniform [0, 1) from a hash of the seed and the given columns."""
    key = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("double") / F.lit(_SCALE)


def generate_dense(spark: SparkSession, n: int = 1000, dim: int = 128, m: int = 100,
                   seed: int = 42, noise: float = 0.2, partitions: int | None = None) -> DataFrame:
    """``(id, vector, name, category)``: rows 1..m are the base vector (row 0)
    plus noise in [-noise, noise); the rest are uniform in [-1, 1)."""
    ids = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    pos = F.sequence(F.lit(0), F.lit(dim - 1))
    base = F.transform(pos, lambda i: _uniform(seed, F.lit(0), i) * 2 - 1)
    fresh = F.transform(pos, lambda i: _uniform(seed, F.col("id"), i) * 2 - 1)
    near = F.zip_with(base, F.transform(pos, lambda i: (_uniform(seed + 1, F.col("id"), i) * 2 - 1) * noise),
                      lambda b, e: b + e)
    vec = F.when(F.col("id") == 0, base).when(F.col("id") <= m, near).otherwise(fresh)
    return ids.select(F.col("id").cast("int").alias("id"),
                      F.transform(vec, lambda x: x.cast("float")).alias("vector"),
                      F.concat(F.lit("item_"), F.col("id").cast("string")).alias("name"),
                      F.pmod(F.col("id"), F.lit(10)).cast("int").alias("category"))


def generate_binary(spark: SparkSession, n: int = 500, n_bytes: int = 64, m: int = 50,
                    seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``(id, vector, name, is_active)`` with ``vector`` as bytes: rows 1..m
    are the base code (row 0) with 1 to 5 bytes redrawn."""
    ids = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    pos = F.sequence(F.lit(0), F.lit(n_bytes - 1))

    def byte(s, row, i):
        return F.floor(_uniform(s, row, i) * 256).cast("int")

    base = F.transform(pos, lambda i: byte(seed, F.lit(0), i))
    fresh = F.transform(pos, lambda i: byte(seed, F.col("id"), i))
    n_changed = F.floor(_uniform(seed + 2, F.col("id"), F.lit(-1)) * 5).cast("int") + 1
    # Bytes at positions chosen by hash are redrawn; the rest copy the base.
    changed = F.transform(F.sequence(F.lit(1), n_changed),
                          lambda j: F.floor(_uniform(seed + 3, F.col("id"), j) * n_bytes).cast("int"))
    near = F.transform(pos, lambda i: F.when(F.array_contains(changed, i), byte(seed + 4, F.col("id"), i))
                       .otherwise(F.element_at(base, i + 1)))
    vals = F.when(F.col("id") == 0, base).when(F.col("id") <= m, near).otherwise(fresh)
    hexed = F.array_join(F.transform(vals, lambda b: F.lpad(F.hex(b), 2, "0")), "")
    return ids.select(F.col("id").cast("int").alias("id"), F.unhex(hexed).alias("vector"),
                      F.concat(F.lit("bin_"), F.col("id").cast("string")).alias("name"),
                      (F.pmod(F.col("id"), F.lit(2)) == 0).alias("is_active"))


def generate_sparse(spark: SparkSession, n: int = 300, size: int = 10000, nnz: int = 50, m: int = 50,
                    seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``(id, vector, name, score)`` with ``vector`` a ``map<bigint,float>`` of
    ``nnz`` distinct indices below ``size`` (one per stratum of size/nnz);
    rows 1..m share the base row's first half of indices."""
    ids = spark.range(0, n, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    stratum = size // nnz
    pos = F.sequence(F.lit(0), F.lit(nnz - 1))

    def index(row, j):
        return (j * stratum + F.floor(_uniform(seed, row, j) * stratum)).cast("bigint")

    keys = F.transform(pos, lambda j: F.when((F.col("id") >= 1) & (F.col("id") <= m) & (j < nnz // 2),
                                             index(F.lit(0), j)).otherwise(index(F.col("id"), j)))
    keys = F.when(F.col("id") == 0, F.transform(pos, lambda j: index(F.lit(0), j))).otherwise(keys)
    vals = F.transform(pos, lambda j: (_uniform(seed + 5, F.col("id"), j) * 2 - 1).cast("float"))
    return ids.select(F.col("id").cast("int").alias("id"), F.map_from_arrays(keys, vals).alias("vector"),
                      F.concat(F.lit("sparse_"), F.col("id").cast("string")).alias("name"),
                      _uniform(seed + 6, F.col("id"), F.lit(0)).alias("score"))
