"""Jobs that move a collection, and that check and repair its migrated copy."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import compact, reconcile, rekey
from ..operators import search as S
from ..operators.batch_scoring import batch_search
from ..operators.snapshot import live_snapshot, newest_rows
from ..session import cut_lineage, work_dir
from ..sinks import collection as C
from ..sinks import added_fields, keyed_copy, migration
from .common import COLLECTION, MIGRATED, current_rows, schema_of, tables

COPIED = ("title", "category", "score", "embedding", "tags", "ref_ids", "meta")


def migrate_collection(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Current rows copied into a new collection with its own declared fields;
    rows that break its limits are set aside with the limits they break."""
    t = tables(spark, folder)
    schema = schema_of(t, MIGRATED)
    stored = migration.migrate(spark, root or work_dir(spark, MIGRATED), current_rows(t), schema)
    return stored.select([f.name for f in schema.fields])


def rekey_collection(spark: SparkSession, folder: str, root: str | None = None,
                     prefix: str = "chunk-") -> DataFrame:
    """The collection moved to text keys with all versions, references and
    deletes; returns its current rows, read from the new logs."""
    t = tables(spark, folder)
    root = root or work_dir(spark, "rekeyed")
    C.create_collection(spark, root, schema_of(t).with_text_keys(("ref_ids",)), with_arrival=True)
    # Versions move as they are, also those that break a limit.
    C.append(spark, root, rekey.with_text_keys(t.insert_log, prefix, references=("ref_ids",)), check_limits=False)
    C.append_deletes(spark, root, rekey.with_text_keys(t.delete_log, prefix))
    live = live_snapshot(C.read_inserts(spark, root), C.read_deletes(spark, root)).rows
    return live.select(*t.insert_log.columns)


def reconcile_migrated_copy(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Upserts and deletes that bring the migrated copy back in line with the
    current rows, applied to the copy stored at ``root``."""
    t = tables(spark, folder)
    if root is None:
        root = work_dir(spark, "copy")
        keyed_copy.create(spark, root, t.target_log)
    source = live_snapshot(t.insert_log, t.delete_log)
    current = cut_lineage(source.rows.select("pk", "partition_id", *COPIED))
    return reconcile.reconcile(spark, root, current, source.conflicts, COPIED)


def migration_search_check(spark: SparkSession, folder: str, max_distance: float = 100.0) -> DataFrame:
    """Per dense KNN request: keys found in the source, in its copy and in both,
    with the lost and the gained keys."""
    t = tables(spark, folder)
    probes = t.probes.where((F.col("search_type") == "KNN") & F.col("metric").isin("COSINE", "L2", "IP"))
    requests = S.collect_requests(probes)
    copy = newest_rows(t.target_log).where(~F.col("_conflict"))

    def found(rows, side):
        hits = batch_search(rows, requests, binary_col=None, knn_distance_threshold=max_distance)
        return hits.select("probe_id", "pk", F.lit(True).alias(side))

    # At most k keys per request and side reach these groups.
    both = found(current_rows(t), "source").join(found(copy, "copy"), ["probe_id", "pk"], "full")
    def keys(side, other):
        return F.array_sort(F.collect_list(F.when(F.col(side) & F.col(other).isNull(), F.col("pk"))))
    result = probes.select("probe_id").join(both, "probe_id", "left").groupBy("probe_id").agg(
        F.count("source").alias("n_source"), F.count("copy").alias("n_copy"),
        F.count_if(F.col("source") & F.col("copy")).alias("n_common"),
        keys("source", "copy").alias("lost"), keys("copy", "source").alias("gained"))
    return result.select("probe_id", "n_source", "n_copy", "n_common",
                         F.try_divide("n_common", "n_source").alias("overlap"), "lost", "gained")


def compact_collection(spark: SparkSession, folder: str, root: str | None = None,
                       horizon: int = 465985496678400000, segment_rows: int = 5000) -> DataFrame:
    """The logs rewritten without what no reading from version ``horizon`` on can
    show; returns the new insert log.  The default horizon is 1 May 2026."""
    t = tables(spark, folder)
    root = root or work_dir(spark, "compacted")
    C.create_collection(spark, root, schema_of(t), with_arrival=True)
    kept = compact.needed_rows(t.insert_log, t.delete_log, horizon)
    # Versions move as they are, also those that break a limit.
    C.append(spark, root, compact.in_full_segments(kept, segment_rows), check_limits=False)
    C.append_deletes(spark, root, t.delete_log.where(F.col("timestamp") > horizon))
    return C.read_inserts(spark, root).select(*t.insert_log.columns)


def backfill_copy_fields(spark: SparkSession, folder: str, root: str | None = None,
                         names: tuple = ("bin_code", "terms")) -> DataFrame:
    """The source's fields ``names`` added to the migrated copy stored at ``root``,
    by key; returns all rows of the extended copy."""
    t = tables(spark, folder)
    if root is None:
        root = work_dir(spark, "extended")
        C.create_collection(spark, root, schema_of(t, MIGRATED))
        C.append(spark, root, t.target_log, check_limits=False)
    source, copy = schema_of(t), added_fields.declared_fields(spark, root)
    fields = [replace(source.by_name(name), field_id=i, is_nullable=True)
              for name, i in zip(names, added_fields.next_ids(copy, len(names)))]
    keys = C.read_inserts(spark, root).select("pk").distinct()
    added_fields.add_fields(spark, root, fields, current_rows(t).select("pk", *names).join(keys, "pk", "left_semi"))
    return added_fields.read_with_added(spark, root).select(*t.target_log.columns, *names)
