"""Typed reads of JSON lines under a collection's declared fields.

Each line is parsed once into a VARIANT, and every declared field is converted by
its own type.  A value that does not fit its field becomes null; it neither
fails the read nor costs the line its other fields, as it would with the JSON
reader of Spark, which also turns ``"5"`` into 5 and blurs null and absent.  Text
fields take any value, as JSON text unless it is text already.

Declared limits (lengths, dimensions, nullability) are not checked here; see
:mod:`quiver.operators.validate`, or :mod:`quiver.operators.ingest` for loads that
name the reason why a line is refused.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ..functions import json_fields as J
from ..functions.codecs import strict_base64
from ..schema import CollectionSchema
from ..session import spread

# JSON types of an array whose elements are null or all fit the element type.
ARRAYS_OF = {"bigint": J.INTEGER_ARRAY, "double": J.NUMBER_OR_NULL_ARRAY, "float": J.NUMBER_OR_NULL_ARRAY}


def _text(x: Column) -> Column:
    kind = J.json_type(x)
    return F.when(kind == "STRING", F.variant_get(x, "$", "string")).when(kind != "VOID", F.to_json(x))


def _by_index(value_type: str) -> Callable[[Column], Column]:
    """An object from decimal integers to numbers or nulls; null if any entry is
    something else or two name the same index."""
    def convert(x: Column) -> Column:
        entries = F.map_entries(J.as_object(x))
        index = F.transform(entries, lambda e: F.when(e["key"].rlike("^-?[0-9]+$"), F.try_to_number(
            e["key"], F.lit("S" + "9" * 38)).try_cast("bigint")))
        fits = (F.forall(index, F.isnotnull) & (F.size(F.array_distinct(index)) == F.size(index))
                & F.forall(entries, lambda e: J.is_absent_or_null(e["value"]) | J.is_number(e["value"])))
        return F.when(fits, F.map_from_arrays(index, F.transform(
            entries, lambda e: F.variant_get(e["value"], "$", value_type))))
    return convert


def converter(dtype: T.DataType) -> Callable[[Column], Column]:
    """The function that turns a JSON value into a column type, or into null."""
    name = dtype.simpleString()
    if name == "string":
        return _text
    if name == "bigint":
        return J.get_long
    if name in ("double", "float"):
        return J.get_double if name == "double" else J.get_float
    if name == "binary":
        return lambda x: strict_base64(J.get_string(x))
    if isinstance(dtype, T.MapType):
        return _by_index(dtype.valueType.simpleString())
    if isinstance(dtype, T.ArrayType):
        element = dtype.elementType.simpleString()
        if element == "string":
            return lambda x: F.transform(J.as_array(x), _text)
        if element in ARRAYS_OF:
            return lambda x: F.when(J.type_matches(x, ARRAYS_OF[element]), F.try_variant_get(x, "$", name))
    raise ValueError(f"no JSON conversion to {name}")


def typed_lines(lines: DataFrame, schema: CollectionSchema, value_col: str = "value",
                keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """``keep`` and the declared fields of every line that is not blank.

    A line that is not one JSON object has null in every field."""
    rows = spread(lines).select(*keep, J.trim_ws(value_col).alias("_line")).where("_line != ''")
    rows = rows.select(*keep, F.when(F.col("_line").startswith("{"), J.parse("_line")).alias("_object"))
    found = rows.select(*keep, *[J.field(F.col("_object"), f.name).alias(f.name) for f in schema.fields])
    return found.select(*keep, *[converter(T._parse_datatype_string(f.spark_type))(F.col(f.name)).alias(f.name)
                                 for f in schema.fields])


def read_json_typed(spark: SparkSession, path: str, schema: CollectionSchema) -> DataFrame:
    """The declared fields of the JSON lines in the files at ``path``."""
    return typed_lines(spark.read.text(path), schema, keep=())
