"""A collection on storage: create it, append to it, read it back.

Layout under ``<root>`` (any Hadoop URI):

* ``schema/``  zero-row Parquet whose fields carry the declared metadata
  (field IDs, data types, limits, nullability), written once;
* ``inserts/partition_id=<p>/segment_id=<s>/``  user fields plus the row
  version ``timestamp``, partitioned so segment reads prune folders;
* ``deletes/``  the primary key, ``timestamp``, ``partition_id``, ``written_at``;
* ``ledger/``  ``(file_name, line_no, pk, timestamp)`` of loaded lines, so
  a reload of the same files appends nothing twice.

Reads always apply the stored schema, so partition columns stay ``bigint``
and an empty collection still has its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ..functions.codecs import is_finite
from ..schema import CollectionSchema, FieldSpec
from ..sources.collection import delete_columns

LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("pk", T.LongType()), T.StructField("timestamp", T.LongType())])


def _path(root: str, part: str) -> str:
    return f"{root.rstrip('/')}/{part}"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def create_collection(spark: SparkSession, root: str, schema: CollectionSchema,
                      with_arrival: bool = False) -> DataFrame:
    """Write the empty typed collection; fail if one exists at ``root``.

    ``with_arrival`` adds the time each row reached the log (``written_at``).
    Returns the stored schema read back, one row per declared field.
    """
    struct = schema.struct_type(with_system=True, with_arrival=with_arrival)
    if _exists(spark, _path(root, "schema")):
        raise FileExistsError(f"collection already exists at {root}")
    spark.createDataFrame([], struct).write.mode("errorifexists").parquet(_path(root, "schema"))
    return describe_collection(spark, root)


def stored_schema(spark: SparkSession, root: str) -> T.StructType:
    return spark.read.parquet(_path(root, "schema")).schema


def describe_collection(spark: SparkSession, root: str) -> DataFrame:
    """One row per declared field of the stored schema (system columns excluded)."""
    rows = []
    for f in stored_schema(spark, root).fields:
        meta = f.metadata or {}
        if meta.get("system") or "field_id" not in meta:
            continue
        rows.append((f.name, int(meta["field_id"]), f.dataType.simpleString(),
                     bool(meta.get("is_nullable", True)), bool(meta.get("is_primary", False))))
    return spark.createDataFrame(rows, "column_name string, field_id bigint, spark_type string, "
                                       "nullable boolean, is_primary boolean")


def schema_from_storage(spark: SparkSession, root: str, name: str) -> CollectionSchema:
    specs = []
    for f in stored_schema(spark, root).fields:
        m = f.metadata or {}
        if m.get("system") or "field_id" not in m:
            continue
        specs.append(FieldSpec(name=f.name, field_id=int(m["field_id"]), data_type=m["data_type"],
                               element_type=m.get("element_type"), is_primary=bool(m.get("is_primary")),
                               is_nullable=bool(m.get("is_nullable", True)), dim=m.get("dim"),
                               max_length=m.get("max_length"), max_capacity=m.get("max_capacity"),
                               description=m.get("description", "")))
    return CollectionSchema(name, tuple(specs))


def read_inserts(spark: SparkSession, root: str) -> DataFrame:
    struct = stored_schema(spark, root)
    path = _path(root, "inserts")
    if not _exists(spark, path):
        return spark.createDataFrame([], struct)
    return spark.read.schema(struct).parquet(path).select(*struct.fieldNames())


def align(df: DataFrame, struct: T.StructType, strict_floats: bool = True) -> DataFrame:
    """Select the stored columns by name and cast to their types.

    ``array<double>`` input for a float vector is narrowed; a value that
    overflows float range becomes infinite and, with ``strict_floats``, is
    rejected with an error rather than stored.
    """
    cols = []
    for f in struct.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        src = df.schema[f.name].dataType
        c = F.col(f.name)
        if (isinstance(f.dataType, T.ArrayType) and isinstance(f.dataType.elementType, T.FloatType)
                and isinstance(src, T.ArrayType) and isinstance(src.elementType, T.DoubleType)):
            narrowed = F.transform(c, lambda x: x.cast("float"))
            if strict_floats:
                bad = F.exists(F.arrays_zip(c.alias("d"), narrowed.alias("f")),
                               lambda z: is_finite(z["d"]) & ~is_finite(z["f"]))
                narrowed = F.when(F.coalesce(bad, F.lit(False)),
                                  F.raise_error(F.lit("float overflow in " + f.name))).otherwise(narrowed)
            cols.append(narrowed.alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


class LimitViolation(ValueError):
    """Rows to append break the collection's declared limits."""


def rejects(spark: SparkSession, root: str, rows: DataFrame, name: str = "collection") -> DataFrame:
    """Rows of ``rows`` (aligned to the stored schema) that break a declared
    limit: their number, primary key and breach codes."""
    from ..operators.validate import violations
    schema = schema_from_storage(spark, root, name)
    aligned = align(rows, stored_schema(spark, root), strict_floats=False)
    return violations(aligned.withColumn("_row", F.monotonically_increasing_id()),
                      schema, keep=("_row", schema.primary.name))


def append(spark: SparkSession, root: str, rows: DataFrame, version: int | None = None,
           partition_id: int = 0, segment_id: int | None = None,
           replace_segments: bool = False, check_limits: bool = True) -> None:
    """Append rows, adding system columns the caller did not supply.

    Rows without a ``timestamp`` all get ``version``; rows without partition
    and segment IDs go to ``partition_id`` and a new segment.  With
    ``check_limits`` (the default) the append fails with
    :class:`LimitViolation` if any row breaks a declared limit; use
    :func:`rejects` to get those rows instead.  With ``replace_segments`` the
    segments written replace any earlier files of the same segments (dynamic
    partition overwrite), which makes a retried write idempotent.
    """
    if check_limits:
        bad = rejects(spark, root, rows).limit(5).collect()
        if bad:
            raise LimitViolation("rows break declared limits: " +
                                 "; ".join(f"{key}: {','.join(codes)}" for _, key, codes in bad))
    struct = stored_schema(spark, root)
    df = rows
    if "timestamp" not in df.columns:
        if version is None:
            raise ValueError("rows carry no timestamp and no version was given")
        df = df.withColumn("timestamp", F.lit(int(version)).cast("bigint"))
    if "partition_id" not in df.columns:
        df = df.withColumn("partition_id", F.lit(int(partition_id)).cast("bigint"))
    if "segment_id" not in df.columns:
        seg = segment_id if segment_id is not None else (version or 0)
        df = df.withColumn("segment_id", F.lit(int(seg)).cast("bigint"))
    writer = align(df, struct).write.partitionBy("partition_id", "segment_id")
    if replace_segments:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(_path(root, "inserts"))


def append_deletes(spark: SparkSession, root: str, deletes: DataFrame) -> None:
    """Append delete records; their key column is named like the primary key."""
    struct = _delete_struct(spark, root)
    deletes.select(*[F.col(f.name).cast(f.dataType) for f in struct.fields]).write.mode("append") \
        .parquet(_path(root, "deletes"))


def read_deletes(spark: SparkSession, root: str) -> DataFrame:
    """All delete records, with keys of the primary key's own type."""
    struct, path = _delete_struct(spark, root), _path(root, "deletes")
    return spark.read.schema(struct).parquet(path) if _exists(spark, path) else spark.createDataFrame([], struct)


def _delete_struct(spark: SparkSession, root: str) -> T.StructType:
    key = schema_from_storage(spark, root, "collection").primary
    return delete_columns(key.name, T._parse_datatype_string(key.spark_type))
