"""Load landed JSON lines into a collection, exactly once per line.

A load checks the lines (:mod:`quiver.operators.ingest`), drops lines the
collection's ledger already holds, gives each new accepted line a version
newer than any stored one (ordered by file name, then line number, so a
later line of the same key wins), appends the rows to the insert log, the
keys to the ledger and the rejected lines to ``quarantine/``.  Running the
same files again appends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ..operators.ingest import Limits, accepted_lines, check_lines, rejected_lines
from . import collection as C

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])


@dataclass
class LoadResult:
    base_version: int


def _max_version(df: DataFrame) -> int:
    row = df.agg(F.max("timestamp").alias("m")).collect()[0]
    return int(row["m"]) if row["m"] is not None else 0


def in_file_order(lines: DataFrame, column: str) -> DataFrame:
    """``lines`` with a ``column`` that numbers them by (file_name, line_no).

    A file's numbers start after the last line of the file before it, whatever
    the lengths.  Only one row per file is ordered in one place."""
    files = lines.groupBy("file_name").agg(F.max("line_no").alias("_last"))
    before = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_name", F.coalesce(F.sum(F.col("_last") + 1).over(before), F.lit(0)).alias("_before"))
    return lines.join(files, "file_name").withColumn(column, F.col("_before") + F.col("line_no")).drop("_before")


def versioned(accepted: DataFrame, base: int) -> DataFrame:
    """Versions newer than ``base``, ordered by (file_name, line_no)."""
    return in_file_order(accepted, "timestamp").withColumn(
        "timestamp", (F.col("timestamp") + F.lit(int(base) + 1)).cast("bigint"))


BATCH = "_batch"


def _read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of every ``<path>/_batch=<id>`` folder, with the batch id."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    if not C._exists(spark, path):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(path)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _read_batches(spark, f"{root.rstrip('/')}/quarantine", QUARANTINE_SCHEMA).drop(BATCH)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    return _read_batches(spark, f"{root.rstrip('/')}/ledger", C.LEDGER_SCHEMA)


def next_batch_id(spark: SparkSession, root: str) -> int:
    led = read_ledger(spark, root).agg(F.max(BATCH).alias("m")).collect()[0]["m"]
    q = _read_batches(spark, f"{root.rstrip('/')}/quarantine", QUARANTINE_SCHEMA) \
        .agg(F.max(BATCH).alias("m")).collect()[0]["m"]
    return max([x for x in (led, q) if x is not None], default=-1) + 1


def load_batch(spark: SparkSession, root: str, lines: DataFrame, limits: Limits, batch_id: int,
               floor_version: int = 0, partition_id: int = 0) -> LoadResult:
    """Load one batch of landed lines; replaying the same ``batch_id`` after a
    failure rewrites exactly what the first attempt wrote.

    Lines already in the ledger of another batch are skipped.  Versions start
    above the floor and above every version of earlier batches; the batch's
    rows form one segment (named by its first version), and the insert
    segment, ledger and quarantine folders of the batch are replaced, never
    appended to."""
    root = root.rstrip("/")
    # Parsed once per load and cached for its three uses; a lost executor's
    # part is recomputed from the landed files.
    checked = check_lines(lines, limits).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _load_checked(spark, root, checked, batch_id, floor_version, partition_id)
    finally:
        checked.unpersist()


def _load_checked(spark, root, checked, batch_id, floor_version, partition_id) -> LoadResult:
    keys = ["file_name", "line_no"]
    earlier = read_ledger(spark, root).where(F.col(BATCH) != batch_id)
    earlier_bad = _read_batches(spark, f"{root}/quarantine", QUARANTINE_SCHEMA).where(F.col(BATCH) != batch_id)
    new_ok = accepted_lines(checked).join(earlier.select(*keys), keys, "left_anti")
    new_bad = rejected_lines(checked).join(earlier_bad.select(*keys), keys, "left_anti")
    last = earlier.agg(F.max("timestamp").alias("m")).collect()[0]["m"]
    base = max(int(last or 0), int(floor_version)) + 1
    rows = versioned(new_ok, base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # Accepted lines already meet stricter rules than the declared limits.
        C.append(spark, root, rows.drop("file_name", "line_no"), partition_id=partition_id,
                 segment_id=base, replace_segments=True, check_limits=False)
        rows.select("file_name", "line_no", "pk", "timestamp").write.mode("overwrite") \
            .parquet(f"{root}/ledger/{BATCH}={int(batch_id)}")
    finally:
        rows.unpersist()
    new_bad.write.mode("overwrite").parquet(f"{root}/quarantine/{BATCH}={int(batch_id)}")
    return LoadResult(base)


def load_lines(spark: SparkSession, root: str, lines: DataFrame, limits: Limits,
               floor_version: int = 0, partition_id: int = 0) -> LoadResult:
    """Append the new accepted lines of ``lines`` to the collection at ``root``
    as the next batch."""
    return load_batch(spark, root, lines, limits, next_batch_id(spark, root),
                      floor_version=floor_version, partition_id=partition_id)


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Loaded rows with the line each came from (ledger joined to inserts)."""
    ins = C.read_inserts(spark, root)
    return read_ledger(spark, root).drop(BATCH).join(ins, ["pk", "timestamp"])


def merge_upserts(current: DataFrame, new_rows: DataFrame, pk: str = "pk",
                  fields=("title", "category", "score", "embedding", "bin_code", "terms",
                          "tags", "ref_ids")) -> DataFrame:
    """Upsert ``new_rows`` (with file_name, line_no) into ``current`` (one row
    per key): per key the new row from the greatest (file_name, line_no) wins,
    else the current row stays.  One aggregation, no join, so a key with many
    new lines is combined map-side.  ``origin`` says where the row came from."""
    fields = list(fields)
    old = current.select(pk, *fields, F.struct(F.lit(0).alias("p"), F.lit(None).cast("string").alias("f"),
                                               F.lit(None).cast("bigint").alias("l")).alias("_order"),
                         F.lit("existing").alias("origin"))
    new = new_rows.select(pk, *fields, F.struct(F.lit(1).alias("p"), F.col("file_name").alias("f"),
                                                F.col("line_no").alias("l")).alias("_order"),
                          F.lit("ingest").alias("origin"))
    both = old.unionByName(new)
    win = both.groupBy(pk).agg(F.max_by(F.struct("origin", *fields), "_order").alias("_w"))
    return win.select(pk, F.col("_w.origin").alias("origin"), *[F.col(f"_w.{f}").alias(f) for f in fields])
