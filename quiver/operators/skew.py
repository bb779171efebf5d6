"""Skew-safe building blocks: joins with hot keys, row replication, comparable rows.

A single key may own a third of a table (a constantly upserted row, a replayed
flush).  Aggregations are safe because Spark combines map-side before the
shuffle; joins and generators are not, so the helpers here spread hot keys
over several tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

# Keys whose rows stay where they are in a join.  Any other key holds less than
# one row in HOT_KEYS.
HOT_KEYS = 1000

# Largest number of copies one generated row may expand to in a single task.
REPLICATE_CHUNK = 1 << 16


def join_counted(rows: DataFrame, keys: DataFrame, on: Sequence[str], count: str,
                 how: str = "inner") -> DataFrame:
    """Join (``inner`` or ``left_semi``) of ``rows`` with ``keys``, which has one
    row per key and the key's number of rows as ``count``.

    The ``HOT_KEYS`` keys with most rows are broadcast, so their rows are never
    shuffled, not even a million copies of one row.  The others meet in an
    ordinary join.  NULL keys match nothing.
    """
    hot = F.broadcast(keys.orderBy(F.desc(count), *on).limit(HOT_KEYS))
    return rows.join(hot, list(on), how).unionByName(
        rows.join(hot.select(*on), list(on), "left_anti").join(keys, list(on), how))


def replicate_rows(df: DataFrame, count_col: str, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times (multiset expansion), in bounded pieces.

    A row asking for many copies is first split into chunks of at most
    ``chunk`` copies; the chunks are spread over tasks before being expanded,
    so one huge count never lands in a single task.
    """
    cols = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    pieces = df.where(n > 0).select(*cols, F.explode(F.sequence(
        F.lit(0).cast("bigint"), ((n - 1) / chunk).cast("bigint"))).alias("_piece"), n.alias("_n"))
    size = F.least(F.lit(chunk).cast("bigint"), F.col("_n") - F.col("_piece") * chunk)
    big = pieces.where(F.col("_n") > chunk).repartition(*[F.col("_piece")] + [F.col(c) for c in cols[:1]])
    small = pieces.where(F.col("_n") <= chunk)
    out = []
    for part in (small, big):
        out.append(part.select(*cols, F.explode(F.array_repeat(F.lit(1), size.cast("int"))).alias("_one"))
                   .drop("_one"))
    return out[0].unionByName(out[1])


def comparable(col: str, dtype: T.DataType) -> Column:
    """An orderable / groupable stand-in for a column: maps become entry
    arrays sorted by key (so entry order never matters); others pass through."""
    c = F.col(col)
    if isinstance(dtype, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def restore(value: Column, dtype: T.DataType) -> Column:
    """Inverse of :func:`comparable`."""
    if isinstance(dtype, T.MapType):
        return F.when(value.isNotNull(), F.map_from_entries(value))
    return value


def comparable_row(df: DataFrame, cols: Sequence[str]) -> Column:
    """A struct of the given columns in comparable form."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.struct(*[comparable(c, types[c]).alias(c) for c in cols])


def restore_row(df: DataFrame, struct_col: Column, cols: Sequence[str]) -> list:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [restore(struct_col[c], types[c]).alias(c) for c in cols]


def has_maps(df: DataFrame) -> bool:
    return any(isinstance(f.dataType, T.MapType) for f in df.schema.fields)


def _zero_folded(col: str, dtype: T.DataType) -> Column:
    """-0.0 written as 0.0 (grouping treats them as equal; text does not)."""
    c = F.col(col)
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c)     # JSON text would stop at milliseconds
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
    if isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, (T.FloatType, T.DoubleType)):
        return F.transform(c, lambda x: F.when(x == 0, F.lit(0.0).cast(dtype.elementType)).otherwise(x))
    if isinstance(dtype, T.MapType) and isinstance(dtype.valueType, (T.FloatType, T.DoubleType)):
        return F.transform_values(c, lambda k, x: F.when(x == 0, F.lit(0.0).cast(dtype.valueType)).otherwise(x))
    return c


def row_digest(df: DataFrame, cols: Sequence[str] | None = None) -> Column:
    """SHA-256 of a row's canonical JSON text: map entries sorted by key,
    -0.0 folded into 0.0, NaN written as NaN, NULL as null.  Rows that
    compare equal the way Spark groups them share a digest, and different
    rows collide with probability about 2^-128.  A digest is 64 characters
    whatever the row's width, so deduplicating or counting distinct rows by
    digest shuffles a fixed, small amount per row."""
    cols = list(cols or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    folded = [_zero_folded(c, types[c]).alias(c) for c in cols]
    parts = []
    for c, expr in zip(cols, folded):
        dt = types[c]
        parts.append((F.array_sort(F.map_entries(expr)) if isinstance(dt, T.MapType) else expr).alias(c))
    return F.sha2(F.to_json(F.struct(*parts)), 256)
