"""Shared pieces of the ready-made jobs: table access and request lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.search import Request, requests_from_rows
from ..operators.snapshot import live_snapshot
from ..schema import CollectionSchema, load_schema
from ..sources.tables import Tables

COLLECTION = "article_chunks"
MIGRATED = "article_chunks_mig"


def tables(spark: SparkSession, folder: str) -> Tables:
    """Lazy readers for the collection tables stored under ``folder``."""
    return Tables(spark, folder)


def schema_of(t: Tables, collection: str = COLLECTION) -> CollectionSchema:
    """The declared fields and limits of ``collection``."""
    return load_schema(t.field_specs, collection)


def request(t: Tables, probe_id: int) -> Request:
    """One search request by id (a single row of the small request table)."""
    rows = t.probes.where(F.col("probe_id") == probe_id).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"request {probe_id} not found exactly once")
    return requests_from_rows(rows)[0]


def current_rows(t: Tables) -> DataFrame:
    """The collection's live rows (newest version per key, deletes applied)."""
    return live_snapshot(t.insert_log, t.delete_log).rows
