"""Compare two collections (or any two DataFrames) as multisets and by key.

Multiset differences are computed the way ``exceptAll`` is, but in one
aggregation: both sides are tagged, unioned and counted per value, so the
totals and both one-sided differences come from the same pass.  Expanding a
count back to rows goes through :func:`~quiver.operators.skew.replicate_rows`
so a value repeated millions of times never lands in one task.

Values compare as Spark groups them: NULL equals NULL, NaN equals NaN,
0.0 equals -0.0, arrays element by element; maps compare by their entries in
any order.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, functions as F, types as T

from .skew import comparable, replicate_rows, restore

USER_FIELDS = ("title", "category", "score", "embedding", "tags", "ref_ids", "meta")


def _aligned(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[comparable(c, types[c]).alias(c) for c in cols])


def multiset_counts(a: DataFrame, b: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per distinct value of ``cols``: occurrences in ``a`` and in ``b``."""
    cols = list(cols)
    ta = _aligned(a, cols).withColumn("_a", F.lit(1)).withColumn("_b", F.lit(0))
    tb = _aligned(b, cols).withColumn("_a", F.lit(0)).withColumn("_b", F.lit(1))
    return ta.unionByName(tb).groupBy(*cols).agg(
        F.sum("_a").cast("bigint").alias("n_a"), F.sum("_b").cast("bigint").alias("n_b"))


def _restored(counts: DataFrame, like: DataFrame, cols: Sequence[str]) -> list:
    types = {f.name: f.dataType for f in like.schema.fields}
    return [restore(F.col(c), types[c]).alias(c) for c in cols]


def only_in_first(a: DataFrame, b: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Multiset difference ``a - b`` on ``cols`` (each value repeated
    max(count in a - count in b, 0) times)."""
    cols = list(cols or a.columns)
    c = multiset_counts(a, b, cols).withColumn("_k", F.col("n_a") - F.col("n_b"))
    rows = replicate_rows(c.select(*cols, "_k"), "_k")
    return rows.select(*_restored(rows, a, cols))


@dataclass
class DiffReport:
    """Totals plus the two one-sided differences of a multiset comparison."""
    summary: DataFrame
    only_a: DataFrame
    only_b: DataFrame

    def show(self, n: int = 5) -> None:
        self.summary.show(truncate=False)
        print("only in A (first rows):")
        self.only_a.show(n, truncate=False)
        print("only in B (first rows):")
        self.only_b.show(n, truncate=False)


def diff_report(a: DataFrame, b: DataFrame, cols: Sequence[str] | None = None) -> DiffReport:
    """``a_total, b_total, a_only, b_only`` in one row, plus both differences.

    Law: a_total - a_only = b_total - b_only (the common part).
    """
    cols = list(cols or a.columns)
    c = multiset_counts(a, b, cols)
    summary = c.agg(
        F.coalesce(F.sum("n_a"), F.lit(0)).cast("bigint").alias("a_total"),
        F.coalesce(F.sum("n_b"), F.lit(0)).cast("bigint").alias("b_total"),
        F.coalesce(F.sum(F.greatest(F.col("n_a") - F.col("n_b"), F.lit(0))), F.lit(0)).cast("bigint").alias("a_only"),
        F.coalesce(F.sum(F.greatest(F.col("n_b") - F.col("n_a"), F.lit(0))), F.lit(0)).cast("bigint").alias("b_only"))
    return DiffReport(summary, only_in_first(a, b, cols), only_in_first(b, a, cols))


def full_row_diff(a: DataFrame, b: DataFrame, cols: Sequence[str],
                  labels=("source_only", "target_only")) -> DataFrame:
    """Rows (on ``cols``) that one side holds more often than the other.

    One output row per surplus copy, tagged ``side`` with ``labels[0]`` for
    surplus in ``a`` and ``labels[1]`` for surplus in ``b``.
    """
    cols = list(cols)
    c = multiset_counts(a, b, cols)
    surplus = (c.select(*cols, F.explode(F.array(
        F.struct(F.lit(labels[0]).alias("side"), (F.col("n_a") - F.col("n_b")).alias("_k")),
        F.struct(F.lit(labels[1]).alias("side"), (F.col("n_b") - F.col("n_a")).alias("_k")))).alias("_s"))
        .select("_s.side", *cols, "_s._k"))
    rows = replicate_rows(surplus, "_k")
    return rows.select("side", *_restored(rows, a, cols))


def key_diff(a: DataFrame, b: DataFrame, pk: str = "pk",
             fields: Sequence[str] = USER_FIELDS) -> DataFrame:
    """Classify keys of ``a`` (one row per key) against ``b`` (any number).

    status: 'missing' (only in a), 'extra' (one row only in b), 'duplicated'
    (two or more rows in b) or 'changed' (one row each, some field differs).
    ``changed_fields`` lists the differing fields, sorted.  A field differs
    when the values of a and b for the key are not all equal, which is
    ``min != max`` over the union; this needs no join, so a key with many b
    rows is combined map-side.
    """
    fields = sorted(fields)
    types = {f.name: f.dataType for f in a.schema.fields}

    def tag(df, side_a):
        return df.select(pk, *[F.struct(comparable(f, types[f]).alias("v")).alias(f) for f in fields],
                         F.lit(1 if side_a else 0).alias("_a"), F.lit(0 if side_a else 1).alias("_b"))

    u = tag(a, True).unionByName(tag(b, False))
    aggs = [F.sum("_a").alias("n_a"), F.sum("_b").alias("n_b")]
    for f in fields:
        aggs += [F.min(f).alias(f"_min_{f}"), F.max(f).alias(f"_max_{f}")]
    g = u.groupBy(pk).agg(*aggs)
    differing = F.filter(F.array(*[F.when(~(F.col(f"_min_{f}") == F.col(f"_max_{f}")), F.lit(f))
                                   for f in fields]), lambda x: x.isNotNull())
    status = (F.when(F.col("n_b") >= 2, "duplicated")
              .when((F.col("n_a") >= 1) & (F.col("n_b") == 0), "missing")
              .when((F.col("n_a") == 0) & (F.col("n_b") == 1), "extra")
              .when(F.size(differing) > 0, "changed"))
    empty = F.array().cast(T.ArrayType(T.StringType()))
    changed = F.when((F.col("n_a") >= 1) & (F.col("n_b") >= 1), differing).otherwise(empty)
    return (g.withColumn("status", status).where(F.col("status").isNotNull())
            .select(pk, "status", changed.alias("changed_fields")))
