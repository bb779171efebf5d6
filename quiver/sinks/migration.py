"""Copy rows into a collection that is created for them, under its own limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ..operators.validate import breach_codes
from ..schema import CollectionSchema
from ..session import cut_lineage
from . import collection as C


def migrate(spark: SparkSession, root: str, rows: DataFrame, schema: CollectionSchema,
            segment_id: int = 1) -> DataFrame:
    """Create the collection at ``root`` (fails if there is one) and append the
    rows that keep all its declared limits, with their versions and partitions.

    Rows that break a limit go to ``<root>/quarantine`` with the codes of what
    they break.  Every row is checked once, so each lands in one of the two.
    Fields are taken by name; the source's other columns are left out.
    Returns the stored rows.
    """
    C.create_collection(spark, root, schema)
    names = [f.name for f in schema.fields]
    checked = cut_lineage(rows.select(*names, "timestamp", "partition_id", breach_codes(schema).alias("violations")))
    broken = F.size("violations") > 0
    C.append(spark, root, checked.where(~broken).drop("violations"), segment_id=segment_id, check_limits=False)
    checked.where(broken).write.parquet(quarantine_path(root))
    return C.read_inserts(spark, root)


def quarantine_path(root: str) -> str:
    return f"{root.rstrip('/')}/quarantine"
