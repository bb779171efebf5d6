"""Primary-key audit of stored rows: repeated keys, single keys, totals.

Counting is one ``groupBy(pk).count()`` (map-side combined, so a hot key
costs nothing extra).  Returning the *rows* of repeated keys needs a join back
to the table; the rows of the most frequent keys stay where they are in it, so
a key holding a large share of the rows never fills one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .skew import join_counted

PK = "pk"


def key_counts(rows: DataFrame, pk: str = PK) -> DataFrame:
    """Rows per key value (NULL keys form one group)."""
    return rows.groupBy(pk).agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_keys(rows: DataFrame, pk: str = PK) -> DataFrame:
    """Non-NULL keys held by more than one row, with their row counts."""
    return key_counts(rows, pk).where(F.col(pk).isNotNull() & (F.col("n_rows") > 1))


def duplicate_key_rows(rows: DataFrame, pk: str = PK) -> DataFrame:
    """Every row whose non-NULL key occurs in two or more rows (repeats kept)."""
    return join_counted(rows, duplicate_keys(rows, pk), [pk], "n_rows", "left_semi")


def unique_key_rows(rows: DataFrame, pk: str = PK) -> DataFrame:
    """Rows whose non-NULL key occurs in exactly one row.

    No join: one aggregation keeps any row per key next to the key's count,
    and the single-row keys are exactly those with count 1.  Map-side
    combining collapses hot keys before the shuffle.
    """
    cols = [c for c in rows.columns if c != pk]
    agg = (rows.where(F.col(pk).isNotNull()).groupBy(pk)
           .agg(F.count(F.lit(1)).alias("_n"), F.any_value(F.struct(*cols)).alias("_row")))
    return agg.where(F.col("_n") == 1).select(*[F.col(pk)] + [F.col("_row")[c].alias(c) for c in cols]) \
        .select(*rows.columns)


def audit_summary(rows: DataFrame, pk: str = PK) -> DataFrame:
    """One row: total, duplicate-key and unique-key row counts, duplicate
    keys and NULL-key rows (duplicate + unique + NULL-key rows = total)."""
    kc = key_counts(rows, pk)
    nn = F.col(pk).isNotNull()
    n = F.col("n_rows")
    return kc.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.sum(F.when(nn & (n > 1), n)), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(nn & (n == 1), n)), F.lit(0)).cast("bigint").alias("unique_rows"),
        F.count(F.when(nn & (n > 1), 1)).cast("bigint").alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(~nn, n)), F.lit(0)).cast("bigint").alias("null_key_rows"))
