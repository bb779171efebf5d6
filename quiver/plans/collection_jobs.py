"""Collection jobs over a table folder: scans, snapshots, audits, diffs, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import audit, diff, profile, snapshot
from ..sources import collection as C
from .common import current_rows, schema_of, tables

# Version numbers are epoch milliseconds shifted left 18 bits.
MAY_2026 = 465985496678400000   # 2026-05-01T00:00Z
JUNE_2026 = 466687623168000000  # 2026-06-01T00:00Z

SAMPLE_PARTITION = 462300000000000101
SAMPLE_SEGMENT = 462310000000000000


# Scans ---------------------------------------------------------------------------

def scan_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row version with its declared types."""
    return C.scan_collection(tables(spark, folder).insert_log)


def scan_fields_by_id(spark: SparkSession, folder: str, field_ids=(100, 102)) -> DataFrame:
    """Only the fields with the given IDs, resolved through the declared schema."""
    t = tables(spark, folder)
    return C.scan_fields(t.insert_log, schema_of(t), field_ids)


def scan_segment(spark: SparkSession, folder: str, partition_id: int = SAMPLE_PARTITION,
                 segment_id: int = SAMPLE_SEGMENT) -> DataFrame:
    """Rows of one segment, by partition and segment ID."""
    return C.scan_segment(tables(spark, folder).insert_log, partition_id, segment_id)


def scan_field_log(spark: SparkSession, folder: str, field_id: int = 104,
                   partition_id: int = SAMPLE_PARTITION, segment_id: int = SAMPLE_SEGMENT) -> DataFrame:
    """One field's values with key and version from one segment."""
    t = tables(spark, folder)
    return C.scan_field_log(t.insert_log, schema_of(t), field_id, partition_id, segment_id)


def incremental_read_since(spark: SparkSession, folder: str, version: int = MAY_2026) -> DataFrame:
    """Row versions strictly newer than ``version``."""
    return C.read_since(tables(spark, folder).insert_log, version)


def scan_collection_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """All delete records, typed."""
    return C.scan_deletes(spark, tables(spark, folder).delete_log)


# Snapshots and history -------------------------------------------------------------

def live_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The collection's current rows (conflicted keys: see :func:`snapshot_conflicts`)."""
    return current_rows(tables(spark, folder))


def snapshot_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keys whose newest version is held by rows that differ."""
    t = tables(spark, folder)
    return snapshot.live_snapshot(t.insert_log, t.delete_log).conflicts


def snapshot_as_of(spark: SparkSession, folder: str, version: int = MAY_2026) -> DataFrame:
    """The rows as they stood at ``version``."""
    t = tables(spark, folder)
    return snapshot.live_snapshot(t.insert_log, t.delete_log, as_of=version).rows


def changes_between_versions(spark: SparkSession, folder: str, t1: int = MAY_2026,
                             t2: int = JUNE_2026) -> DataFrame:
    """Keys inserted, updated or deleted between two versions."""
    t = tables(spark, folder)
    return snapshot.changes_between(t.insert_log, t.delete_log, t1, t2)


def key_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per inserted key: copies, versions, range, deletes and liveness."""
    t = tables(spark, folder)
    return snapshot.key_history(t.insert_log, t.delete_log)


def delete_log_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct delete record with its copies and effect."""
    t = tables(spark, folder)
    return snapshot.delete_effects(t.insert_log, t.delete_log)


# Key audit --------------------------------------------------------------------------

def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL keys held by more than one stored row, with their row counts."""
    return audit.duplicate_keys(tables(spark, folder).insert_log)


def duplicate_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row whose key is held by two or more rows (repeats kept)."""
    return audit.duplicate_key_rows(tables(spark, folder).insert_log)


def unique_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows whose key is held by exactly one row."""
    return audit.unique_key_rows(tables(spark, folder).insert_log)


# Diff against the migrated copy -------------------------------------------------------

def diff_collections_report(spark: SparkSession, folder: str, show: bool = True) -> DataFrame:
    """Multiset comparison of the key columns of source and migrated copy;
    with ``show``, prints the totals and five rows of each one-sided
    difference."""
    t = tables(spark, folder)
    rep = diff.diff_report(t.insert_log.select("pk"), t.target_log.select("pk"))
    if show:
        rep.show(5)
    return rep.summary


def diff_only_source(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held more often by the source than by the migrated copy (multiset A - B)."""
    t = tables(spark, folder)
    return diff.only_in_first(t.insert_log.select("pk"), t.target_log.select("pk"))


def diff_only_target(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held more often by the migrated copy than by the source (multiset B - A)."""
    t = tables(spark, folder)
    return diff.only_in_first(t.target_log.select("pk"), t.insert_log.select("pk"))


FULL_ROW_FIELDS = ("pk", "title", "category", "score", "embedding", "tags", "ref_ids", "meta")


def diff_full_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose user fields differ between the current rows and the copy."""
    t = tables(spark, folder)
    a = current_rows(t).select(*FULL_ROW_FIELDS)
    b = t.target_log.select(*FULL_ROW_FIELDS)
    return diff.full_row_diff(a, b, FULL_ROW_FIELDS)


def key_level_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: missing, extra, duplicated or changed, with the differing fields."""
    t = tables(spark, folder)
    return diff.key_diff(current_rows(t), t.target_log)


# Profiles and plain queries -------------------------------------------------------------

def profile_collection(spark: SparkSession, folder: str) -> DataFrame:
    """Per column: type, row and non-NULL counts, leading distinct counts, numeric statistics."""
    return profile.profile(tables(spark, folder).insert_log)


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """count / mean / sample stddev / min / max of each numeric column, as doubles."""
    return profile.describe_columns(tables(spark, folder).insert_log)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct values (NULL counted) of the first three simple columns."""
    return profile.distinct_counts(tables(spark, folder).insert_log)


def select_simple_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows projected on their first three non-vector, non-JSON columns."""
    return profile.select_simple(tables(spark, folder).insert_log)


def count_filtered(spark: SparkSession, folder: str, bound: float = 0.5) -> DataFrame:
    """All stored rows and those whose score exceeds ``bound`` (NaN counts as above)."""
    return profile.count_filtered(tables(spark, folder).insert_log, F.col("score") > F.lit(bound))


def filter_conjunction(spark: SparkSession, folder: str, category: str = "news",
                       bound: float = 0.8) -> DataFrame:
    """Rows of one exact category value whose score exceeds ``bound``."""
    rows = tables(spark, folder).insert_log
    return rows.where((F.col("category") == F.lit(category)) & (F.col("score") > F.lit(bound))) \
        .select("pk", "timestamp", "category", "score")


def group_stats_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact category value: rows, mean non-NULL score, latest version."""
    return profile.group_stats(tables(spark, folder).insert_log)


def sort_by_score_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every row by score descending (NaN first, NULL last) then version, with its rank."""
    return profile.rank_by_score_time(tables(spark, folder).insert_log)


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """A repeatable first ``n`` rows ordered by key, version and segment."""
    return profile.preview(tables(spark, folder).insert_log, n,
                           cols=["pk", "timestamp", "segment_id", "title"])


def segment_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition and segment: rows, keys, version range, repeats and late rows."""
    return profile.segment_counts(tables(spark, folder).insert_log)


def hourly_version_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Batch form of the hourly counts (the streaming job keeps it running)."""
    return profile.hourly_counts(tables(spark, folder).insert_log)
