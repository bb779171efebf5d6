"""A keyed changelog: where streaming aggregations publish their results.

Streaming aggregations in ``update`` mode emit, per micro-batch, the new
value of every key the batch touched.  :class:`KeyedChangelog` writes each
batch to its own folder ``<path>/_batch=<id>``, replacing that folder when a
batch is replayed after a failure, so every batch lands exactly once.  The
maintained table is the latest record per key, read with one aggregation
(``max_by`` over the batch id), which Spark combines map-side.

Every ``fold_every`` batches the table as it stands is written beside the log, to
``<path>-state/_batch=<id>``.  Readers take the last such table and the batches
after it, so reading costs what the table holds, not how long the stream has run.
Older folders are no longer read; they may be deleted at any time.  A log belongs
to one stream checkpoint, whose batch ids it uses.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

BATCH = "_batch"


class KeyedChangelog:
    def __init__(self, path: str, keys: Sequence[str], fold_every: int = 50):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.fold_every = fold_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` callback: replace this batch's folder."""
        spark = batch.sparkSession
        if batch_id and batch_id % self.fold_every == 0 and self.exists(spark):
            # Batches before this one are complete and never replayed again.
            last = int(batch_id) - 1
            self._latest(spark, last).write.mode("overwrite").parquet(self._state(last))
        batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={int(batch_id)}")

    def _state(self, batch_id) -> str:
        return f"{self.path}-state/{BATCH}={batch_id}"

    def _files(self, spark: SparkSession, pattern: str) -> list:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
        return list(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or [])

    def exists(self, spark: SparkSession) -> bool:
        return bool(self._files(spark, self.path))

    def folded(self, spark: SparkSession) -> Optional[int]:
        """The last batch that a completely written state table holds."""
        done = self._files(spark, f"{self._state('*')}/_SUCCESS")
        return max((int(f.getPath().getParent().getName().split("=")[1]) for f in done), default=None)

    def latest(self, spark: SparkSession) -> DataFrame:
        """Latest record per key across all batches written so far."""
        return self._latest(spark)

    def _latest(self, spark: SparkSession, last: Optional[int] = None) -> DataFrame:
        log, folded = spark.read.parquet(self.path), self.folded(spark)
        if last is not None:
            log = log.where(F.col(BATCH) <= last)
        if folded is not None:
            state = spark.read.schema(log.drop(BATCH).schema).parquet(self._state(folded))
            log = log.where(F.col(BATCH) > folded).unionByName(state.withColumn(BATCH, F.lit(folded)))
        values = [c for c in log.columns if c not in self.keys and c != BATCH]
        agg = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_r"))
        return agg.select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in values])
