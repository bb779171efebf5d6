"""Ingest, validation and export jobs over a table folder.

Jobs that write put their output under a fresh folder of the session's
shared checkpoint folder (see :func:`quiver.session.work_dir`) and return
what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators import audit, ingest, validate
from ..sinks import collection as C
from ..sinks import export, loader
from ..session import work_dir
from ..sources.json_lines import typed_lines
from .common import COLLECTION, current_rows, schema_of, tables

EXPORT_COLUMNS = ("pk", "timestamp", "segment_id", "title", "category", "embedding",
                  "bin_code", "terms", "tags", "ref_ids", "meta")


def _limits(t):
    return ingest.Limits.from_schema(schema_of(t))


def create_collection(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Create the empty typed collection from its declared fields (fails if
    it exists) and describe the stored schema."""
    t = tables(spark, folder)
    root = root or work_dir(spark, COLLECTION)
    return C.create_collection(spark, root, schema_of(t))


def load_json_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the landed lines into a new collection whose versions follow the
    stored insert log; return the appended rows with their source lines."""
    t = tables(spark, folder)
    root = root or work_dir(spark, COLLECTION)
    schema = schema_of(t)
    C.create_collection(spark, root, schema)
    floor = loader._max_version(t.insert_log)
    loader.load_lines(spark, root, t.ingest_lines, ingest.Limits.from_schema(schema), floor_version=floor)
    return loader.loaded_rows(spark, root).select(*ingest.OUTPUT)


def read_json_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line that is not blank as a typed row; values that do not fit
    their field are null, and no limit is checked."""
    t = tables(spark, folder)
    return typed_lines(t.ingest_lines, schema_of(t))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line the loader rejects, with the first failing check."""
    t = tables(spark, folder)
    return ingest.rejected_lines(ingest.checked_once(t.ingest_lines, _limits(t)))


def narrow_double_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Landed embedding arrays narrowed to floats, with overflow and precision-loss flags."""
    return ingest.narrow_double_vectors(tables(spark, folder).ingest_lines)


def decode_bf16_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Landed base64 bfloat16 embeddings decoded to float vectors."""
    return ingest.decode_bf16_lines(tables(spark, folder).ingest_lines)


def decode_binary_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Landed base64 binary codes decoded to bytes, with bit counts."""
    return ingest.decode_binary_lines(tables(spark, folder).ingest_lines)


def decode_sparse_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Landed term-weight objects turned into sparse vectors keyed by index."""
    return ingest.decode_sparse_lines(tables(spark, folder).ingest_lines)


def validate_collection_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows breaking the declared limits, with their breach codes."""
    t = tables(spark, folder)
    return validate.violations(t.insert_log, schema_of(t))


def extract_meta_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level lang, source, n_tokens and chunk presence from each row's JSON meta."""
    return validate.meta_fields(tables(spark, folder).insert_log)


def upsert_merge_snapshot(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the accepted landed lines into the current rows as upserts and
    write the merged table (overwriting, so a rerun gives the same table)."""
    t = tables(spark, folder)
    new_rows = ingest.accepted_lines(ingest.checked_once(t.ingest_lines, _limits(t)))
    merged = loader.merge_upserts(current_rows(t), new_rows)
    out = out or work_dir(spark, "merged")
    export.write_parquet(merged, out)
    return spark.read.parquet(out)


def export_collection_parquet(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parquet copy of the whole stored collection, read back."""
    out = out or work_dir(spark, "export")
    export.write_parquet(tables(spark, folder).insert_log, out)
    return spark.read.parquet(out)


def export_duplicates_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Duplicate-key rows as one headed CSV file, read back as text."""
    rows = audit.duplicate_key_rows(tables(spark, folder).insert_log).select(*EXPORT_COLUMNS)
    out = out or work_dir(spark, "duplicates-csv")
    export.write_csv(rows, out)
    return export.read_csv_text(spark, out, EXPORT_COLUMNS)


def key_audit_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Key audit counts; the duplicate-key and unique-key rows are exported
    as one headed CSV file each (``<out>/duplicates``, ``<out>/uniques``)."""
    rows = tables(spark, folder).insert_log
    out = out or work_dir(spark, "key-audit")
    export.write_csv(audit.duplicate_key_rows(rows), f"{out}/duplicates")
    export.write_csv(audit.unique_key_rows(rows), f"{out}/uniques")
    return audit.audit_summary(rows)
