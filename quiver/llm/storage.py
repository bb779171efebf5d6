"""Intermediate tables on the shared file system."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quiver.session import work_dir


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written as Parquet under the shared checkpoint folder and read
    again: later steps neither recompute them nor depend on one executor.

    The shuffle files behind the table are freed once it is written, so a job
    of many steps needs the disk of its largest step.
    """
    spark = rows.sparkSession
    path, before = work_dir(spark, purpose), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(rows.schema).parquet(path)
