"""Bring a stored copy of a collection back in line with the source's rows."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..session import cut_lineage
from ..sinks import keyed_copy
from .skew import row_digest


def repairs(current: DataFrame, conflicts: DataFrame, copy: DataFrame, fields: Sequence[str],
            pk: str = "pk") -> DataFrame:
    """One row per key that the copy must change: its ``action`` and new values.

    'upsert' where ``current`` (one row per key) has a key that the copy lacks,
    holds more than once or with other values; 'delete', with null values, where
    only the copy has it.  Keys of ``conflicts`` are left alone.

    Both sides meet as digests of their fields in one aggregation, so a key with
    many copies is combined before the shuffle, and only rows to upsert are
    fetched whole.
    """
    cols = [pk, *fields]

    def side(rows, name):
        return rows.select(pk, row_digest(rows, cols).alias("digest"), F.lit(name).alias("side"))

    marks = side(current, "current").union(side(copy, "copy")).union(
        conflicts.select(pk, F.lit(None).cast("string"), F.lit("conflict")))
    counts = marks.groupBy(pk).agg(
        *[F.count_if(F.col("side") == s).alias(f"n_{s}") for s in ("current", "copy", "conflict")],
        (F.min("digest") == F.max("digest")).alias("equal"))
    action = (F.when(F.col("n_conflict") > 0, None)
              .when(F.col("n_current") == 0, "delete")
              .when((F.col("n_copy") != 1) | ~F.col("equal"), "upsert"))
    todo = counts.select(pk, action.alias("action")).where("action IS NOT NULL")
    return todo.join(current.select(*cols), pk, "left").select(pk, "action", *fields)


def reconcile(spark: SparkSession, root: str, current: DataFrame, conflicts: DataFrame,
              fields: Sequence[str], pk: str = "pk") -> DataFrame:
    """Repair the copy stored at ``root`` (see :mod:`quiver.sinks.keyed_copy`) and
    return what was done; a second run finds nothing to do.

    Upserted rows get a version and a segment newer than all of the copy's, and
    the partition of their source row.
    """
    copy = keyed_copy.read(spark, root)
    done = cut_lineage(repairs(current, conflicts, copy, fields, pk))
    newest = F.lit((copy.agg(F.max("timestamp")).first()[0] or 0) + 1).cast("bigint")
    rows = (done.where("action = 'upsert'").join(current.select(pk, "partition_id"), pk)
            .withColumns({"timestamp": newest, "segment_id": newest}).select(*copy.columns))
    keyed_copy.replace_keys(spark, root, done.select(pk), rows, pk)
    return done
