"""Exports: headed CSV with vectors as text, and Parquet copies.

CSV cannot hold arrays, maps or bytes, so :func:`csv_ready` turns them into
text first: arrays and maps become JSON (floats in shortest round-trip form,
NaN and infinities as bare tokens), binaries lowercase hex.  Text is
written RFC 4180 style (quotes doubled, white space kept, NULL as an empty
unquoted field) so commas, quotes and line breaks read back unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from . import csv_blocks

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


FLOATS = (T.FloatType, T.DoubleType)


def _number_text(x):
    """JSON text of a float: shortest round-trip digits; NaN and infinities
    as the bare tokens common JSON readers accept."""
    return (F.when(x.isNull(), F.lit("null")).when(F.isnan(x), F.lit("NaN"))
            .when(x == F.lit(float("inf")), F.lit("Infinity"))
            .when(x == F.lit(float("-inf")), F.lit("-Infinity")).otherwise(x.cast("string")))


def float_array_json(c):
    return F.when(c.isNotNull(), F.concat(F.lit("["), F.array_join(F.transform(c, _number_text), ","), F.lit("]")))


def float_map_json(c):
    entries = F.transform(F.array_sort(F.map_entries(c)), lambda e: F.concat(
        F.lit('"'), e["key"].cast("string"), F.lit('":'), _number_text(e["value"])))
    return F.when(c.isNotNull(), F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}")))


def csv_ready(df: DataFrame) -> DataFrame:
    """Every column as text: numbers in decimal, arrays / maps as JSON,
    binaries as lowercase hex, strings unchanged."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        dt = f.dataType
        if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, FLOATS):
            cols.append(float_array_json(c).alias(f.name))
        elif isinstance(dt, T.MapType) and isinstance(dt.valueType, FLOATS):
            cols.append(float_map_json(c).alias(f.name))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(c).alias(f.name))
        elif isinstance(f.dataType, T.BinaryType):
            cols.append(F.lower(F.hex(c)).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c)
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite ``path`` with a headed CSV of ``df``.

    ``single_file`` gives exactly one CSV file.  On a mounted file system many
    tasks fill it; other stores cannot write into the middle of a file, so there
    one task writes it.  Turn it off to write one file per task instead.
    """
    out = csv_ready(df)
    if single_file and (folder := csv_blocks.mounted(df.sparkSession, path)):
        csv_blocks.write_one_file(out, path, folder, CSV_OPTIONS)
        return
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Stand-in for a quoted empty field while reading, so it is not taken for NULL.
_EMPTY = "\u0000"


def read_csv_text(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read an export back with every column as text: an unquoted empty
    field is NULL, a quoted empty field the empty string.

    Files on a mounted file system are read in ranges by many tasks, line
    breaks in their texts included; elsewhere one task reads each file.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    options = {**CSV_OPTIONS, "multiLine": "true", "emptyValue": _EMPTY}
    if csv_blocks.mounted(spark, path):
        files = [(r.path.removeprefix("file:"), r.length) for r in
                 spark.read.format("binaryFile").load(path).select("path", "length").collect()]
        raw = csv_blocks.read_records(spark, files).select(
            F.from_csv("record", schema.toDDL(), options).alias("r")).select("r.*")
    else:
        raw = spark.read.schema(schema).options(**options).csv(path)
    return raw.select(*[F.when(F.col(c) == _EMPTY, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns])


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a Parquet copy of ``df``."""
    df.write.mode("overwrite").parquet(path)
