"""Fields added to a stored collection without touching its stored rows.

Each addition is a folder ``<root>/added/ids=<field ids>/`` of its own, with the
primary key and the new fields' values, one row per key; its columns carry the
fields' declarations.  Every row version of a key reads the same values.  An
addition counts once it is written completely.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..schema import CollectionSchema, FieldSpec
from .collection import read_inserts, schema_from_storage


def _additions(spark: SparkSession, root: str) -> list[str]:
    """Folders of complete additions, in order of their names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/added/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found)


def declared_fields(spark: SparkSession, root: str) -> CollectionSchema:
    """The collection's fields, added ones included."""
    stored = schema_from_storage(spark, root, "collection")
    added = []
    for folder in _additions(spark, root):
        for f in spark.read.parquet(folder).schema.fields:
            if f.name != stored.primary.name:
                added.append(FieldSpec(f.name, **f.metadata))
    return CollectionSchema(stored.name, (*stored.fields, *added))


def next_ids(schema: CollectionSchema, n: int) -> list[int]:
    """``n`` field ids above all that ``schema`` uses."""
    last = max(f.field_id for f in schema.fields)
    return list(range(last + 1, last + 1 + n))


def add_fields(spark: SparkSession, root: str, fields: Sequence[FieldSpec], values: DataFrame) -> None:
    """Declare ``fields`` and store their ``values``, a table of the primary key and
    one column per field with at most one row per key.  Rows of keys without values
    read null, so the fields must be nullable."""
    known = declared_fields(spark, root)
    taken = {f.name for f in known.fields} | {f.field_id for f in known.fields}
    for f in fields:
        if f.name in taken or f.field_id in taken:
            raise ValueError(f"field {f.name!r} or its id {f.field_id} is declared already")
        if not f.is_nullable:
            raise ValueError(f"field {f.name!r} must be nullable")
    key = known.primary.name
    repeated = values.groupBy(key).count().where("count > 1").limit(1).collect()
    if repeated:
        raise ValueError(f"key {repeated[0][0]!r} has more than one row of values")
    columns = [F.col(f.name).cast(f.spark_type).alias(f.name, metadata=f.metadata()) for f in fields]
    ids = "-".join(str(f.field_id) for f in fields)
    values.select(key, *columns).write.parquet(f"{root.rstrip('/')}/added/ids={ids}")


def read_with_added(spark: SparkSession, root: str) -> DataFrame:
    """All stored rows with the added fields."""
    rows, key = read_inserts(spark, root), schema_from_storage(spark, root, "collection").primary.name
    for folder in _additions(spark, root):
        rows = rows.join(spark.read.parquet(folder), key, "left")
    return rows
