"""A table stored in buckets of its keys, so that some keys can be replaced
without rewriting the others.

Layout under ``<root>``:

* ``rows/load=<id>/bucket=<n>/``  rows, by the load that wrote them;
* ``loads/``  ``(version, bucket, load)``: which load holds a bucket from a
  version on.  The newest version of each bucket counts.

A load becomes visible with its rows in ``loads``, in one small file.  One that
fails before that leaves files that no reader looks at; nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BUCKETS = 64        # for copies up to about a hundred GB; more for larger ones


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _loads(spark: SparkSession, root: str) -> list:
    """(bucket, version, load) of every bucket's newest load, one per bucket."""
    return (spark.read.parquet(f"{root}/loads").groupBy("bucket")
            .agg(F.max(F.struct("version", "load")).alias("newest"))
            .select("bucket", "newest.version", "newest.load").collect())


def _write(spark: SparkSession, root: str, rows: DataFrame, key: str, buckets: int, touched: list,
           version: int) -> None:
    load = uuid.uuid4().hex
    (rows.withColumn("bucket", _bucket(key, buckets)).hint("rebalance", "bucket")
     .write.partitionBy("bucket").parquet(f"{root}/rows/load={load}"))
    (spark.createDataFrame([(version, b, load) for b in touched], "version long, bucket int, load string")
     .coalesce(1).write.mode("append").parquet(f"{root}/loads"))


def create(spark: SparkSession, root: str, rows: DataFrame, key: str = "pk", buckets: int = BUCKETS) -> None:
    """Store ``rows`` as a new copy at ``root``."""
    _write(spark, root, rows, key, buckets, list(range(buckets)), 1)
    spark.createDataFrame([], rows.schema).write.parquet(f"{root}/schema")


def _stored(spark: SparkSession, root: str, loads: list) -> DataFrame:
    schema = spark.read.parquet(f"{root}/schema").schema
    held = [f"{r.load}/{r.bucket}" for r in loads]      # a filter on folders alone
    return (spark.read.schema(schema.add("load", "string").add("bucket", "integer")).parquet(f"{root}/rows")
            .where(F.concat_ws("/", "load", "bucket").isin(held)).drop("load", "bucket"))


def read(spark: SparkSession, root: str) -> DataFrame:
    """The copy's rows."""
    return _stored(spark, root, _loads(spark, root))


def replace_keys(spark: SparkSession, root: str, keys: DataFrame, rows: DataFrame, key: str = "pk") -> None:
    """Remove all rows with one of ``keys`` and add ``rows``, whose keys are
    among them.  Only buckets with such a key are read and written."""
    loads = _loads(spark, root)
    touched = {r.bucket for r in keys.select(_bucket(key, len(loads)).alias("bucket")).distinct().collect()}
    if not touched:
        return
    affected = [r for r in loads if r.bucket in touched]
    kept = _stored(spark, root, affected).join(keys.select(key).distinct(), key, "left_anti")
    _write(spark, root, kept.unionByName(rows), key, len(loads), sorted(touched),
           max(r.version for r in loads) + 1)
