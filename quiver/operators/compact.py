"""Compaction of a collection's logs up to a version.

Readings from a given version (the horizon) on see only the newest rows of each
key at the horizon, unless deleted by then, and whatever came later.  The rest can
go, and so can the deletes that have taken effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ..session import cut_lineage
from .skew import row_digest
from .snapshot import PART, PK, TS, apply_deletes

SEGMENT = "segment_id"


def needed_rows(inserts: DataFrame, deletes: DataFrame, horizon: int, pk: str = PK) -> DataFrame:
    """The insert-log rows that a reading from ``horizon`` on can show.

    Rows that differ in nothing but their segment are copies; one stays.  If a
    key's newest version has rows in several partitions, they stay or go together.
    """
    old = F.col(TS) <= F.lit(int(horizon))
    # Decided on narrow columns; joined on key and version, which spreads a busy key.
    versions = inserts.where(old).select(pk, TS, PART)
    newest = versions.groupBy(pk).agg(F.max(TS).alias(TS))
    held = versions.distinct().join(newest, [pk, TS], "left_semi")
    alive = apply_deletes(held, deletes.where(old), pk).select(pk, TS).distinct()
    kept = inserts.where(~old).unionByName(inserts.where(old).join(alive, [pk, TS], "left_semi"))
    digest = row_digest(inserts, [c for c in inserts.columns if c != SEGMENT])
    return kept.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")


def in_full_segments(rows: DataFrame, size: int, pk: str = PK) -> DataFrame:
    """``rows`` with new segment ids from 1 on: each segment holds up to ``size`` rows
    of one partition, in order of key and version, and only a partition's last one
    has room left.

    Rows are numbered where they lie after a distributed sort; what is gathered is
    one count per task and partition.
    """
    lying = cut_lineage(rows.repartitionByRange(PART, pk, TS).sortWithinPartitions(PART, pk, TS)
                        .withColumn("_task", F.spark_partition_id())
                        .withColumn("_row", F.monotonically_increasing_id()))
    runs = lying.groupBy(PART, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    runs = runs.withColumn("_before", F.sum("_n").over(Window.partitionBy(PART).orderBy("_task")) - F.col("_n"))
    segments = runs.groupBy(PART).agg(F.ceil(F.sum("_n") / size).alias("_segments"))
    segments = segments.withColumn("_earlier", F.sum("_segments").over(Window.orderBy(PART)) - F.col("_segments"))
    placed = lying.join(F.broadcast(runs.join(segments, PART)), [PART, "_task"])
    place = F.col("_before") + F.col("_row") - F.col("_first")
    return placed.withColumn(SEGMENT, F.col("_earlier") + F.floor(place / size) + 1).select(*rows.columns)
