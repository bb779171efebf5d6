"""Profiles and plain queries over stored rows.

Every statistic is one aggregation over the table (a single scan with
map-side partial aggregation); per-column results are unpivoted with
``inline`` on the one-row result instead of running one job per column.
"""

from __future__ import annotations

from math import isfinite
from typing import Sequence

from pyspark.sql import DataFrame, Window, functions as F, types as T

from ..schema import simple_columns
from .ranking import global_rank

NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.DoubleType, T.FloatType)

# A version's time is its upper bits: epoch milliseconds = timestamp >> 18.
VERSION_SHIFT = 18


def version_millis(ts="timestamp"):
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.shiftright(col, VERSION_SHIFT)


def version_time(ts="timestamp"):
    """Row version as a UTC timestamp (millisecond precision)."""
    return F.timestamp_millis(version_millis(ts))


def version_hour(ts="timestamp"):
    """Start of the UTC hour holding the version's time, whatever the session
    time zone (computed on epoch milliseconds, not with date_trunc)."""
    ms = version_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(3_600_000)))


def late_flag(ts="timestamp", written_at="written_at", tolerance_micros: int = 3_600_000_000):
    """True when the row reached the log more than ``tolerance`` after its version time."""
    return (F.unix_micros(F.col(written_at)) - version_millis(ts) * 1000) > F.lit(tolerance_micros)


def _shifts(df: DataFrame, cols: Sequence[str]) -> dict:
    """Per column a finite value near the data, in its own type: its minimum.

    Variance is computed on ``x - shift``.  64-bit integers are subtracted as
    integers, so 18-digit keys that differ by 1 stay apart, which they would not
    as doubles.  One cheap aggregation finds the shifts."""
    if not cols:
        return {}
    row = df.agg(*[F.min(c).alias(c) for c in cols]).collect()[0]
    return {c: 0 if row[c] is None or not isfinite(row[c]) else row[c] for c in cols}


def _stats_struct(c: str, dtype: T.DataType, shift=0):
    x, low = F.col(c), F.lit(shift).cast(dtype)
    # Integers more than 64 bits apart are far enough for doubles.
    d = F.coalesce(F.try_subtract(x, low).cast("double"), x.cast("double") - low.cast("double"))
    mean = F.avg(d) + low.cast("double")
    if isinstance(dtype, T.IntegralType):
        exact = T.DecimalType(38, 15)
        mean = (F.avg(d).cast(exact) + low.cast(exact)).cast("double")
    return [F.count(x).alias(f"{c}__count"), mean.alias(f"{c}__mean"),
            F.stddev_samp(d).alias(f"{c}__stddev"), F.min(x).cast("double").alias(f"{c}__min"),
            F.max(x).cast("double").alias(f"{c}__max")]


def numeric_columns(df: DataFrame) -> list:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def describe_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """count / mean / sample stddev / min / max per numeric column, typed.

    Unlike ``DataFrame.describe`` the statistics stay doubles; NaN counts as a
    value, makes mean and stddev NaN and is the maximum; NULLs are skipped.
    """
    cols = list(cols or numeric_columns(df))
    shifts = _shifts(df, cols)
    aggs = [a for c in cols for a in _stats_struct(c, df.schema[c].dataType, shifts[c])]
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              F.col(f"{c}__count").cast("bigint").alias("count"),
                              F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                              F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
                     for c in cols])
    return one.select(F.inline(rows))


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None, n: int = 3) -> DataFrame:
    """Exact distinct values per column, NULL counted as a value."""
    cols = list(cols or simple_columns(df)[:n])
    one = df.agg(*[F.count_distinct(F.struct(F.col(c))).alias(c) for c in cols])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("distinct_count"))
        for c in cols])))


def profile(df: DataFrame, n_distinct: int = 3) -> DataFrame:
    """Per column: type, row and non-NULL counts, distinct counts for the
    leading simple columns, and statistics for bigint / double columns."""
    distinct_cols = simple_columns(df)[:n_distinct]
    stat_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.LongType, T.DoubleType))]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        aggs.append(F.count(F.col(f.name)).alias(f"{f.name}__nn"))
    for c in distinct_cols:
        aggs.append(F.count_distinct(F.struct(F.col(c))).alias(f"{c}__distinct"))
    shifts = _shifts(df, stat_cols)
    for c in stat_cols:
        aggs += _stats_struct(c, df.schema[c].dataType, shifts[c])
    one = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    entries = []
    for f in df.schema.fields:
        c = f.name
        has_stats = c in stat_cols
        entries.append(F.struct(
            F.lit(c).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("__rows").cast("bigint").alias("row_count"),
            F.col(f"{c}__nn").cast("bigint").alias("non_null_count"),
            (F.col(f"{c}__distinct") if c in distinct_cols else F.lit(None)).cast("bigint").alias("distinct_count"),
            (F.col(f"{c}__mean") if has_stats else null_d).alias("mean"),
            (F.col(f"{c}__stddev") if has_stats else null_d).alias("stddev"),
            (F.col(f"{c}__min") if has_stats else null_d).alias("min"),
            (F.col(f"{c}__max") if has_stats else null_d).alias("max")))
    return one.select(F.inline(F.array(*entries)))


def select_simple(df: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` columns that are not vectors, maps or JSON text."""
    return df.select(*simple_columns(df)[:n])


def count_filtered(df: DataFrame, predicate) -> DataFrame:
    """``total_rows`` and ``matching_rows`` in one scan."""
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count(F.when(predicate, 1)).alias("matching_rows"))


def group_stats(df: DataFrame, group: str = "category", score: str = "score",
                ts: str = "timestamp") -> DataFrame:
    """Per group: row count, mean non-NULL score, latest version."""
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("count"),
                                 F.avg(score).alias("avg_score"), F.max(ts).alias("latest_timestamp"))


def rank_by_score_time(df: DataFrame, score: str = "score", ts: str = "timestamp",
                       cols: Sequence[str] = ("pk", "timestamp", "score")) -> DataFrame:
    """Every row ordered by score descending (NaN first, NULL last) then
    version ascending, with ``rank`` = 1 + rows strictly before."""
    order = [F.col(score).desc_nulls_last(), F.col(ts).asc_nulls_last()]
    return global_rank(df.select(*cols), order, [score, ts], "rank")


def preview(df: DataFrame, n: int = 20, order: Sequence[str] = ("pk", "timestamp", "segment_id"),
            cols: Sequence[str] | None = None) -> DataFrame:
    """A repeatable first ``n`` rows with ``position`` 1..n."""
    by = [F.col(c).asc_nulls_first() for c in order]
    top = df.orderBy(*by).limit(n)
    out = top.withColumn("position", F.row_number().over(Window.orderBy(*by)))
    return out.select("position", *(cols or df.columns))


def segment_counts(df: DataFrame, pk: str = "pk") -> DataFrame:
    """Per (partition, segment): rows, keys, version range, repeats, late rows.

    Rows are first counted per distinct whole row, identified by a digest of
    the row (see :func:`quiver.operators.skew.row_digest`), so the shuffle
    carries a key, a version and a digest per row rather than the row; the
    second, small aggregation per segment reads repeats as rows minus
    distinct rows.
    """
    from .skew import row_digest
    late = F.coalesce(late_flag(), F.lit(False))
    grouped = (df.select("partition_id", "segment_id", pk, "timestamp", late.alias("_late"),
                         row_digest(df).alias("_digest"))
               .groupBy("partition_id", "segment_id", "_digest")
               .agg(F.count(F.lit(1)).alias("_n"), F.first(pk).alias(pk), F.first("timestamp").alias("timestamp"),
                    F.first("_late").alias("_late")))
    return grouped.groupBy("partition_id", "segment_id").agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count_distinct(pk).alias("n_keys"),
        F.min("timestamp").alias("min_version"), F.max("timestamp").alias("max_version"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("n_repeats"),
        F.coalesce(F.sum(F.when(F.col("_late"), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_late"))


def hourly_counts(df: DataFrame, pk: str = "pk") -> DataFrame:
    """Rows, keys and late rows per partition and hour of version time."""
    hour = version_hour().alias("hour_start")
    return df.groupBy("partition_id", hour).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(pk).alias("n_keys"),
        F.count(F.when(late_flag(), 1)).alias("n_late"))
