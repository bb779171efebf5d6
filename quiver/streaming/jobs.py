"""Structured Streaming jobs over a collection's logs and landing folders.

Each job reads Parquet files as they land in a folder (``readStream`` with a
fixed schema), keeps its progress and state in a checkpoint folder, and
publishes results so that a stop and restart neither loses nor repeats
input:

* :func:`snapshot_upkeep` - current rows from the insert and delete logs;
* :func:`category_stats` - running per-category counts, mean score, latest version;
* :func:`dedup_inserts`   - insert-log rows with verbatim repeats dropped;
* :func:`hourly_counts`   - row versions per partition and hour of version time;
* :func:`json_ingest`     - landed JSON lines loaded into a collection;
* :func:`saved_search_alerts` - inserted row versions that match saved range searches.

``run_until_consumed`` processes everything that has landed, then stops.  A
micro-batch takes files up to ``BATCH_BYTES``, so many small files cost no more
batches than a few large ones; ``max_files_per_trigger`` limits their number instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..operators.batch_scoring import all_matches
from ..operators.ingest import Limits
from ..operators.profile import late_flag, version_hour
from ..operators.skew import restore_row, row_digest
from ..operators.snapshot import apply_deletes, conflict_flag, newest_aggregates
from ..sinks import loader
from .changelog import KeyedChangelog

BATCH_BYTES = 1 << 30       # of landed files in one micro-batch


def landed(spark: SparkSession, folder: str, schema: T.StructType,
           max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of Parquet files landing in ``folder``."""
    limit = (("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None
             else ("maxFilesPerTrigger", max_files_per_trigger))
    return spark.readStream.schema(schema).option(*limit).parquet(folder)


def run_until_consumed(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df_writer, checkpoint: str):
    return df_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


# --- current rows --------------------------------------------------------------------

@dataclass
class SnapshotUpkeep:
    """Changelogs of the two keyed aggregations behind the current rows."""
    newest: KeyedChangelog
    deletes: KeyedChangelog
    columns: tuple
    schema: T.StructType

    def current(self, spark: SparkSession) -> DataFrame:
        """The maintained current rows (newest version per key, deletes applied,
        conflicted keys left out)."""
        return self._rows(spark, conflicted=False)

    def conflicts(self, spark: SparkSession) -> DataFrame:
        return self._rows(spark, conflicted=True).select("pk", "timestamp")

    def _rows(self, spark, conflicted: bool) -> DataFrame:
        newest = self.newest.latest(spark)
        like = spark.createDataFrame([], self.schema)
        cols = [c for c in self.columns if c != "pk"]
        restored = newest.select("pk", *restore_row(like, F.col("_hi"), cols), conflict_flag().alias("_c"))
        if conflicted:
            return restored.where("_c")
        clean = restored.where(~F.col("_c")).drop("_c")
        dels = self.deletes.latest(spark).withColumnRenamed("_del_ts", "timestamp")
        return apply_deletes(clean, dels).select(*self.columns)


def snapshot_upkeep(spark: SparkSession, inserts_dir: str, deletes_dir: str, out: str,
                    checkpoint: str, insert_schema: T.StructType, delete_schema: T.StructType,
                    max_files_per_trigger: int | None = None, columns=None) -> SnapshotUpkeep:
    """Consume what has landed in both logs and update the current rows.

    Inserts are folded into ``max`` / ``min`` of the whole row per key (the
    newest version, and whether differing rows share it); deletes into the
    greatest delete version per key and partition.  Both are monotone, so a
    late older version never replaces a newer one and a late delete still
    applies.  Spark keeps both aggregates in its checkpointed state store.
    """
    cols = list(columns or [f.name for f in insert_schema.fields])
    ins = landed(spark, inserts_dir, insert_schema, max_files_per_trigger).select(*cols)
    others = [c for c in cols if c != "pk"]
    if others[0] != "timestamp":
        others = ["timestamp"] + [c for c in others if c != "timestamp"]
    # State per key: the newest row and two digests (not a second row).
    newest = ins.groupBy("pk").agg(*newest_aggregates(ins, others))
    dels = (landed(spark, deletes_dir, delete_schema, max_files_per_trigger)
            .groupBy("pk", "partition_id").agg(F.max("timestamp").alias("_del_ts")))
    upkeep = maintained_snapshot(spark, out, insert_schema, cols)
    q1 = _start(newest.writeStream.outputMode("update").foreachBatch(upkeep.newest.write_batch),
                f"{checkpoint}/newest")
    q2 = _start(dels.writeStream.outputMode("update").foreachBatch(upkeep.deletes.write_batch),
                f"{checkpoint}/deletes")
    run_until_consumed(q1)
    run_until_consumed(q2)
    return upkeep


def maintained_snapshot(spark: SparkSession, out: str, insert_schema: T.StructType, columns) -> SnapshotUpkeep:
    """Reopen a maintained snapshot written by :func:`snapshot_upkeep`."""
    return SnapshotUpkeep(KeyedChangelog(f"{out}/newest", ["pk"]),
                          KeyedChangelog(f"{out}/deletes", ["pk", "partition_id"]), tuple(columns),
                          T.StructType([insert_schema[c] for c in columns]))


# --- running category statistics ------------------------------------------------------

def category_stats(spark: SparkSession, inserts_dir: str, out: str, checkpoint: str,
                   insert_schema: T.StructType, max_files_per_trigger: int | None = None) -> KeyedChangelog:
    """Per category: rows, mean non-NULL score (NaN if any NaN), latest version."""
    rows = landed(spark, inserts_dir, insert_schema, max_files_per_trigger)
    agg = rows.groupBy("category").agg(F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg_score"),
                                       F.max("timestamp").alias("latest_timestamp"))
    log = KeyedChangelog(out, ["category"])
    run_until_consumed(_start(agg.writeStream.outputMode("update").foreachBatch(log.write_batch),
                              checkpoint))
    return log


# --- verbatim repeats ---------------------------------------------------------------------

def dedup_inserts(spark: SparkSession, inserts_dir: str, out: str, checkpoint: str,
                  insert_schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct insert-log row once, however late its repeat
    comes (no watermark: the digest of every distinct row stays in state)."""
    rows = landed(spark, inserts_dir, insert_schema, max_files_per_trigger)
    # Dedup state holds one 64-character digest per distinct row, not the row.
    distinct = rows.withColumn("_digest", row_digest(rows)).dropDuplicates(["_digest"]).drop("_digest")
    q = _start(distinct.writeStream.format("parquet").option("path", out).outputMode("append"),
               checkpoint)
    run_until_consumed(q)
    return spark.read.schema(insert_schema).parquet(out)


# --- hourly version counts -------------------------------------------------------------------

def hourly_counts(spark: SparkSession, inserts_dir: str, out: str, checkpoint: str,
                  insert_schema: T.StructType, max_files_per_trigger: int | None = None) -> KeyedChangelog:
    """Row and late-row counts per (partition, hour of version time, key);
    :func:`hourly_rollup` turns them into per-hour rows, keys and late rows.
    Late rows count in their version's hour however late they arrive."""
    rows = landed(spark, inserts_dir, insert_schema, max_files_per_trigger)
    hour = version_hour().alias("hour_start")
    agg = rows.groupBy("partition_id", hour, "pk").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(late_flag(), 1)).alias("n_late"))
    log = KeyedChangelog(out, ["partition_id", "hour_start", "pk"])
    run_until_consumed(_start(agg.writeStream.outputMode("update").foreachBatch(log.write_batch),
                              checkpoint))
    return log


def hourly_rollup(spark: SparkSession, log: KeyedChangelog) -> DataFrame:
    per_key = log.latest(spark)
    return per_key.groupBy("partition_id", "hour_start").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"), F.count("pk").alias("n_keys"),
        F.sum("n_late").cast("bigint").alias("n_late"))


# --- landed JSON lines ---------------------------------------------------------------------------

def json_ingest(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                lines_schema: T.StructType, limits: Limits, floor_version: int = 0,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Load landed JSON-line records ``(file_name, line_no, value)`` into the
    collection at ``root`` as they arrive; each micro-batch is one
    replay-safe load.  Returns every loaded row with its source line."""
    lines = landed(spark, landing_dir, lines_schema, max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        loader.load_batch(spark, root, batch, limits, batch_id, floor_version=floor_version)

    run_until_consumed(_start(lines.writeStream.foreachBatch(load), checkpoint))
    return loader.loaded_rows(spark, root)


# --- saved searches ------------------------------------------------------------------------------

def saved_search_alerts(spark: SparkSession, inserts_dir: str, out: str, checkpoint: str,
                        insert_schema: T.StructType, requests, max_files_per_trigger: int | None = None) -> DataFrame:
    """Row versions that match one of the range searches ``requests``, once per
    search and version: ``(probe_id, pk, timestamp, score)``.

    Each micro-batch writes its matches to a folder of its own, replaced when the
    batch is replayed, and no state is kept.  Repeats across batches are folded on
    reading; of rows that share key and version the best score stands.
    """
    rows = landed(spark, inserts_dir, insert_schema, max_files_per_trigger)
    log = KeyedChangelog(out, ["probe_id", "pk", "timestamp"])
    matches = all_matches(rows, requests, id_cols=("pk", "timestamp"))
    run_until_consumed(_start(matches.writeStream.foreachBatch(log.write_batch), checkpoint))
    return (spark.read.schema(matches.schema).parquet(out).groupBy(*log.keys)
            .agg(F.min_by("score", "badness").alias("score")))
