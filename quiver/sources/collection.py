"""Scans of a stored collection: whole, by field ID, by segment, by version.

All scans are plain DataFrame projections and filters, so Parquet does the
work: a field list becomes the scan's ``ReadSchema`` (column pruning) and a
segment or version bound becomes ``PushedFilters`` / partition pruning.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..schema import CollectionSchema



def delete_columns(key: str = "pk", key_type: T.DataType = T.LongType()) -> T.StructType:
    """Columns of a delete log; its keys have the type of the primary key."""
    return T.StructType([
        T.StructField(key, key_type), T.StructField("timestamp", T.LongType()),
        T.StructField("partition_id", T.LongType()), T.StructField("written_at", T.TimestampType())])


def scan_collection(inserts: DataFrame) -> DataFrame:
    """Every stored row version, verbatim repeats and deleted keys included."""
    return inserts


def scan_fields(inserts: DataFrame, schema: CollectionSchema,
                field_ids: Iterable[int]) -> DataFrame:
    """Only the fields with the given numeric IDs, resolved through the schema.

    System columns are not added; an ID the collection does not declare raises
    ``KeyError`` instead of yielding an empty column.
    """
    names = schema.names_for_ids(list(field_ids))
    return inserts.select(*names)


def scan_segment(inserts: DataFrame, partition_id: int, segment_id: int) -> DataFrame:
    """Rows of one segment addressed by partition and segment ID."""
    return inserts.where((F.col("partition_id") == F.lit(partition_id).cast("bigint"))
                         & (F.col("segment_id") == F.lit(segment_id).cast("bigint")))


def scan_segment_path(spark: SparkSession, segment_dir: str, base_path: str,
                      schema: T.StructType | None = None) -> DataFrame:
    """Rows of one segment addressed by its storage folder.

    ``segment_dir`` is ``<base>/partition_id=<p>/segment_id=<s>``; reading it
    with ``basePath`` keeps the partition columns, typed by ``schema`` when one
    is given (so they stay ``bigint``).
    """
    reader = spark.read.option("basePath", base_path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(segment_dir)


def scan_field_log(inserts: DataFrame, schema: CollectionSchema, field_id: int,
                   partition_id: int, segment_id: int) -> DataFrame:
    """One field's values with key and version, from one segment."""
    (name,) = schema.names_for_ids([field_id])
    pk = schema.primary.name
    return scan_segment(inserts, partition_id, segment_id).select(pk, "timestamp", name)


def read_since(inserts: DataFrame, version: int) -> DataFrame:
    """Row versions strictly newer than ``version`` (incremental reads).

    The cut is on the row version, not on arrival time, and reaches the scan
    as a pushed-down Parquet filter.
    """
    return inserts.where(F.col("timestamp") > F.lit(version).cast("bigint"))


def scan_deletes(spark: SparkSession, deletes: DataFrame | str | None,
                 columns: T.StructType = delete_columns()) -> DataFrame:
    """All delete records, typed; an empty typed frame when there are none."""
    if deletes is None:
        return spark.createDataFrame([], columns)
    if isinstance(deletes, str):
        try:
            return spark.read.schema(columns).parquet(deletes)
        except Exception as exc:  # a collection that never deleted has no folder
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], columns)
            raise
    return deletes.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in columns.fields])
