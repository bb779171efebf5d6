"""Declared collection schemas: field specs, Spark types and limits.

A collection's fields are declared as rows of a *field specs* table
(``collection, field_name, field_id, data_type, element_type, is_primary,
is_nullable, dim, max_length, max_capacity, description``).  The spec table is
tiny (one row per field), so it is read to the driver once and turned into a
:class:`CollectionSchema`.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from typing import Optional

from pyspark.sql import DataFrame, functions as F, types as T

# Declared data types and the Spark type each is stored as.
SCALAR_TYPES = {
    "Int64": "bigint",
    "VarChar": "string",
    "Double": "double",
    "FloatVector": "array<float>",
    "BinaryVector": "binary",
    "SparseFloatVector": "map<bigint,float>",
    "JSON": "string",
}

# System columns every stored row carries besides its user fields.
SYSTEM_COLUMNS = ("timestamp", "partition_id", "segment_id")
ARRIVAL = "written_at"      # when a row reached the log; kept by collections created with it

# Column kinds that are not "simple" for profiling: vectors, maps and JSON text.
VECTOR_TYPES = ("FloatVector", "BinaryVector", "SparseFloatVector")


def spark_type_of(data_type: str, element_type: Optional[str] = None) -> str:
    """Spark DDL type string of a declared data type."""
    if data_type == "Array":
        if element_type not in SCALAR_TYPES:
            raise ValueError(f"unsupported array element type {element_type!r}")
        return f"array<{SCALAR_TYPES[element_type]}>"
    if data_type not in SCALAR_TYPES:
        raise ValueError(f"unsupported data type {data_type!r}")
    return SCALAR_TYPES[data_type]


@dataclass(frozen=True)
class FieldSpec:
    name: str
    field_id: int
    data_type: str
    element_type: Optional[str] = None
    is_primary: bool = False
    is_nullable: bool = True
    dim: Optional[int] = None
    max_length: Optional[int] = None
    max_capacity: Optional[int] = None
    description: str = ""

    @property
    def spark_type(self) -> str:
        return spark_type_of(self.data_type, self.element_type)

    def metadata(self) -> dict:
        meta = {"field_id": self.field_id, "data_type": self.data_type,
                "is_primary": self.is_primary, "is_nullable": self.is_nullable,
                "description": self.description}
        for key in ("element_type", "dim", "max_length", "max_capacity"):
            value = getattr(self, key)
            if value is not None:
                meta[key] = value
        return meta


@dataclass(frozen=True)
class CollectionSchema:
    name: str
    fields: tuple = field(default_factory=tuple)

    @property
    def primary(self) -> FieldSpec:
        prim = [f for f in self.fields if f.is_primary]
        if len(prim) != 1:
            raise ValueError(f"collection {self.name!r} must declare exactly one primary key")
        return prim[0]

    def by_name(self, name: str) -> FieldSpec:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(f"collection {self.name!r} has no field {name!r}")

    def by_type(self, data_type: str) -> list:
        return [f for f in self.fields if f.data_type == data_type]

    def names_for_ids(self, field_ids) -> list:
        """Resolve numeric field IDs to names; an undeclared ID is an error."""
        known = {f.field_id: f.name for f in self.fields}
        missing = [i for i in field_ids if i not in known]
        if missing:
            raise KeyError(f"collection {self.name!r} declares no field with id(s) {missing}")
        return [known[i] for i in field_ids]

    def with_text_keys(self, references: tuple = (), max_length: int = 32) -> "CollectionSchema":
        """The same fields with a VarChar primary key; ``references`` names array
        fields whose elements are keys and become text as well."""
        def changed(f: FieldSpec) -> FieldSpec:
            if f.is_primary:
                return replace(f, data_type="VarChar", max_length=max_length)
            if f.name in references:
                return replace(f, element_type="VarChar", max_length=max_length)
            return f
        return CollectionSchema(self.name, tuple(map(changed, self.fields)))

    def struct_type(self, with_system: bool = True, with_arrival: bool = False) -> T.StructType:
        """Spark schema of stored rows: user fields, then the system columns."""
        cols = []
        for f in self.fields:
            cols.append(T.StructField(f.name, T._parse_datatype_string(f.spark_type),
                                      True, metadata=f.metadata()))
        if with_system:
            for name in SYSTEM_COLUMNS:
                cols.append(T.StructField(name, T.LongType(), True,
                                          metadata={"system": True}))
        if with_arrival:
            cols.append(T.StructField(ARRIVAL, T.TimestampType(), True, metadata={"system": True}))
        return T.StructType(cols)


def _opt_int(value):
    if value is None:
        return None
    try:
        if value != value:  # NaN from a numeric column
            return None
    except TypeError:
        pass
    return int(value)


def load_schema(field_specs: DataFrame, collection: str) -> CollectionSchema:
    """Read one collection's declared fields (a handful of rows) to the driver."""
    rows = (field_specs.where(F.col("collection") == collection)
            .orderBy("field_id").collect())
    if not rows:
        raise KeyError(f"no fields declared for collection {collection!r}")
    specs = []
    for r in rows:
        d = r.asDict()
        specs.append(FieldSpec(
            name=d["field_name"], field_id=int(d["field_id"]), data_type=d["data_type"],
            element_type=d.get("element_type"), is_primary=bool(d["is_primary"]),
            is_nullable=bool(d["is_nullable"]), dim=_opt_int(d.get("dim")),
            max_length=_opt_int(d.get("max_length")),
            max_capacity=_opt_int(d.get("max_capacity")),
            description=d.get("description") or ""))
    return CollectionSchema(collection, tuple(specs))


def simple_columns(df: DataFrame, exclude=("meta",)) -> list:
    """Columns that are not vectors, maps or JSON text, in table order.

    Vectors are ``array<float>`` and ``binary`` columns; maps are sparse
    vectors.  JSON text columns are named in ``exclude`` (their type is plain
    string, so the name is what marks them).
    """
    out = []
    for f in df.schema.fields:
        dt = f.dataType
        if f.name in exclude:
            continue
        if isinstance(dt, (T.BinaryType, T.MapType)):
            continue
        if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, (T.FloatType, T.DoubleType)):
            continue
        out.append(f.name)
    return out
