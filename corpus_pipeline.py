"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes the documents that the stage before it kept.  ``run`` writes
every stage's result to the shared checkpoint folder and reads it again, so a
lost executor repeats part of one stage only.

Stages decide row by row, not by ``doc_id``: documents whose ``doc_id`` is null or
repeated are documents like others.  Null texts count as empty ones.  Columns
beyond ``doc_id``, ``text`` and ``source`` travel along under any name.  An empty
table passes through every stage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm import exact_dedup, jaccard_join, mixing, pieces, quality_rules
from quiver.llm.storage import stored

FILE_ROWS = 40          # bits of a row number that count rows within a file


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass all quality rules; empty ones do not."""
    verdicts = quality_rules.apply_rules(docs.withColumn("row", F.struct(*docs.columns)), key="row")
    # A verdict that depends on the row's place, always true here, stays above
    # the measures; a filter pushed below them would compute each one again
    # wherever a rule mentions it.
    placed = F.monotonically_increasing_id() >= 0
    return verdicts.withColumn("kept", F.col("kept") & placed).where("kept").select("row.*")


def numbered(docs: DataFrame) -> DataFrame:
    """Each document as ``doc``, with its text, its source and a ``row`` number.

    The number is the place of the row in the files it was read from, so it costs
    no sort and is the same in every task that reads it.  Rows that come from
    elsewhere are stored first.
    """
    try:
        files = docs.select("_metadata.file_path").distinct()
    except AnalysisException:
        docs = stored(docs, "documents")
        files = docs.select("_metadata.file_path").distinct()
    paths = sorted(r.file_path for r in files.collect())
    places = docs.sparkSession.createDataFrame(list(enumerate(paths)), "file long, path string")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text", "source",
                       F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("place"))
    return rows.join(F.broadcast(places), "path").select(        # one row per file
        (F.shiftleft("file", FILE_ROWS) + F.col("place")).alias("row"), "text", "source", "doc")


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts: the longest as written, then
    the first in the files."""
    rows = numbered(docs)
    kept = exact_dedup.exact_duplicates(rows, key="row").where("kept").select("row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, the first in the files, of each group that shares most of its
    five-word runs; texts without words stay."""
    rows = numbered(docs)
    kept = jaccard_join.near_duplicates(rows, key="row").where("row = component_id").select("row")
    return rows.join(kept, "row", "left_semi").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Each document as often as the mix takes it, or not at all; documents
    without a source are a source of their own."""
    rows = numbered(docs)
    copies = mixing.mix(rows, key="row").where("copies > 0").select("row", F.col("copies").cast("int"))
    return (rows.join(copies, "row")
            .select("doc", F.explode(F.array_repeat(F.lit(True), F.col("copies"))))
            .select("doc.*"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each document of the mix; a document without text has none."""
    return pieces.encode_documents(docs, pieces.model_path()).select("doc_id", "ids")


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mixing sources", mix_sources),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a table folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
