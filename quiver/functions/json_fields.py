"""Typed access to fields of JSON text, with strict JSON types.

Text is parsed once into a VARIANT (``try_parse_json``); each field is then
looked up with ``variant_get`` and its JSON type read with
``schema_of_variant`` on that one field.  This tells apart what a permissive
JSON reader blurs: a missing key (SQL NULL), a JSON ``null`` (type VOID), the
integer ``5``, the decimal ``5.0`` and the string ``"5"``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_INT = "TINYINT|SMALLINT|INT|BIGINT"
_NUM = r"TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\)"
INTEGER_TYPES = f"^({_INT})$"
NUMBER_TYPES = f"^({_NUM})$"
# An array's type is the merge of its elements' types: one check covers all.
NUMBER_ARRAY = f"^ARRAY<({_NUM})>$"
NUMBER_OR_NULL_ARRAY = f"^ARRAY<({_NUM}|VOID)>$"
INTEGER_ARRAY = f"^ARRAY<({_INT}|VOID)>$"
STRING_ARRAY = "^ARRAY<(STRING|VOID)>$"
# An object whose keys are all decimal integers and whose values are all numbers.
NUMBER_BY_INDEX = f"^(`-?[0-9]{{1,18}}`: ({_NUM}))?$"

END_MARK = "end of landed value"
# JSON white space plus the other ASCII white space characters.
WS_TRIM = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(text) -> Column:
    """Trim all leading and trailing white space (not only blanks)."""
    return F.regexp_replace(_col(text), WS_TRIM, "")


def parse(text) -> Column:
    """VARIANT of the text, NULL when it is not one valid JSON value.

    The parser stops after the first value.  With the text as the first item of
    an array that ends in a mark, anything that follows the value either breaks
    the array or moves the mark.
    """
    items = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{END_MARK}"]')))
    whole = F.try_variant_get(items, "$[1]", "string") == END_MARK
    return F.when(whole, F.variant_get(items, "$[0]", "variant"))


def is_object_text(text) -> Column:
    """Valid JSON whose first character is ``{`` (so it is one object)."""
    t = _col(text)
    return F.coalesce(t.rlike(r"^\s*\{") & parse(t).isNotNull(), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The VARIANT value of a top-level key; SQL NULL when the key is absent."""
    path = f"$.{name}" if _plain(name) else f"$['{name}']"
    return F.variant_get(v, path, "variant")


def _plain(name: str) -> bool:
    return name.replace("_", "").isalnum()


def json_type(x: Column) -> Column:
    """JSON type of a VARIANT: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN,
    VOID (JSON null), OBJECT<...>, ARRAY<...>; NULL for a SQL NULL."""
    return F.when(x.isNotNull(), F.schema_of_variant(x))


def is_absent_or_null(x: Column) -> Column:
    return x.isNull() | (json_type(x) == "VOID")


def is_integer(x: Column) -> Column:
    return F.coalesce(json_type(x).rlike(INTEGER_TYPES), F.lit(False))


def is_number(x: Column) -> Column:
    return F.coalesce(json_type(x).rlike(NUMBER_TYPES), F.lit(False))


def is_string(x: Column) -> Column:
    return F.coalesce(json_type(x) == "STRING", F.lit(False))


def type_matches(x: Column, pattern: str) -> Column:
    return F.coalesce(json_type(x).rlike(pattern), F.lit(False))


def as_array(x: Column) -> Column:
    """``array<variant>`` when the value is a JSON array, else NULL."""
    return F.try_variant_get(x, "$", "array<variant>")


def as_object(x: Column) -> Column:
    """``map<string,variant>`` when the value is a JSON object, else NULL."""
    return F.when(F.coalesce(json_type(x).startswith("OBJECT"), F.lit(False)),
                  F.try_variant_get(x, "$", "map<string,variant>"))


def get_string(x: Column) -> Column:
    return F.when(is_string(x), F.variant_get(x, "$", "string"))


def get_long(x: Column) -> Column:
    return F.when(is_integer(x), F.variant_get(x, "$", "bigint"))


def get_double(x: Column) -> Column:
    return F.when(is_number(x), F.variant_get(x, "$", "double"))


def get_float(x: Column) -> Column:
    return F.when(is_number(x), F.variant_get(x, "$", "float"))


def raw_json(text, name: str) -> Column:
    """The JSON text of a top-level value, as written (compact form)."""
    t = _col(text)
    v = field(parse(t), name)
    compound = F.coalesce(json_type(v).rlike("^(OBJECT|ARRAY)"), F.lit(False))
    return F.when(is_absent_or_null(v), None).when(
        compound, F.get_json_object(t, f"$.{name}")).otherwise(F.to_json(v))


def is_number_by_index(x: Column) -> Column:
    """Whether a value is an object from decimal integers to numbers."""
    return type_is_number_by_index(json_type(x))


def type_is_number_by_index(kind: Column) -> Column:
    """The same from the value's JSON type.  Entries are checked one by one; a
    single pattern over thousands would exhaust the stack."""
    entries = F.split(kind.substr(F.lit(8), F.length(kind) - 8), ", (?=`)")
    return F.coalesce(kind.startswith("OBJECT<")
                      & F.forall(entries, lambda e: e.rlike(NUMBER_BY_INDEX)), F.lit(False))
