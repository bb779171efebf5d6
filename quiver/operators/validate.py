"""Check rows against declared limits; pull fields out of JSON meta.

The limits of a collection lie in its field specs: nullability, ``max_length`` in
UTF-8 bytes, ``dim`` and ``max_capacity``.  They are compiled into one array of
breach codes, whatever fields the collection declares, so a table of any schema
is checked in one projection.  A limit that is not declared does not apply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ..functions import json_fields as J
from ..functions.vectors import dense_is_valid
from ..schema import CollectionSchema, FieldSpec


def _singular(name: str) -> str:
    return name[:-1] if name.endswith("s") else f"{name}_element"


def _breaches(f: FieldSpec) -> list:
    """(code, condition) pairs for the limits of one field."""
    value, name = F.col(f.name), f.name
    text = f.data_type == "VarChar"
    text_elements = f.data_type == "Array" and f.element_type == "VarChar"
    found = []
    if not f.is_nullable:
        found.append((f"{name}_null", value.isNull()))
    if text and f.max_length is not None:
        found.append((f"{name}_too_long", F.octet_length(value) > f.max_length))
    if text_elements and f.max_length is not None:
        found.append((f"{_singular(name)}_too_long", F.exists(value, lambda x: F.octet_length(x) > f.max_length)))
    if f.data_type == "Array" and f.max_capacity is not None:
        found.append((f"{name}_capacity", F.size(value) > f.max_capacity))
    if f.data_type == "FloatVector":
        dim = F.size(value) if f.dim is None else F.lit(f.dim)
        found += [(f"{name}_dim", F.size(value) != dim),
                  (f"{name}_not_finite", (F.size(value) == dim) & ~dense_is_valid(value, dim))]
    if f.data_type == "BinaryVector" and f.dim is not None:
        found.append((f"{name}_size", F.octet_length(value) != f.dim // 8))
    if f.data_type == "JSON":
        found.append((f"{name}_not_json", J.parse(value).isNull()))
    return [(code, value.isNotNull() & broken if code != f"{name}_null" else broken) for code, broken in found]


def breach_codes(schema: CollectionSchema) -> Column:
    """Sorted codes of the limits that a row breaks, an empty array if none."""
    codes = sorted((pair for f in schema.fields for pair in _breaches(f)), key=lambda pair: pair[0])
    return F.filter(F.array(*[F.when(F.coalesce(broken, F.lit(False)), F.lit(code)) for code, broken in codes]),
                    lambda c: c.isNotNull())


def violations(rows: DataFrame, schema: CollectionSchema,
               keep=("pk", "timestamp", "segment_id")) -> DataFrame:
    """Rows breaking at least one limit with the sorted list of breach codes."""
    return rows.select(*keep, breach_codes(schema).alias("violations")).where(F.size("violations") > 0)


def meta_fields(rows: DataFrame, meta: str = "meta") -> DataFrame:
    """lang / source (top-level strings), n_tokens (top-level integer) and
    has_chunk (key present) from each row's JSON meta text."""
    t = F.col(meta)
    v = F.when(J.is_object_text(t), J.parse(t))
    return rows.select(
        "pk", "timestamp",
        J.get_string(J.field(v, "lang")).alias("lang"),
        J.get_string(J.field(v, "source")).alias("source"),
        J.get_long(J.field(v, "n_tokens")).alias("n_tokens"),
        F.when(v.isNotNull(), J.field(v, "chunk").isNotNull()).alias("has_chunk"))
