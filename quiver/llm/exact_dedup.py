"""Exact duplicates by composable polynomial fingerprints.

Two texts are equal when they match after all white space is taken out.  Each
normalised text is cut into chunks whose polynomial hashes are computed alone
and combined by length-shifted arithmetic.  A text above ``LONG`` bytes sends its
chunks out as rows, so that many tasks hash them, and a sum brings the parts of
its fingerprint together.  Texts with equal fingerprints are then compared chunk
by chunk: an aggregation keeps the least and the greatest chunk at each position,
and a group where they differ is split by content digest.

Null and empty texts, and texts of white space alone, are equal to each other.
Rows that repeat both key and text are one document: all of them are kept or
none.  Only the key and the text column are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.storage import stored
from quiver.operators.skew import join_counted

CHUNK = 1 << 16
LONG = 1 << 20          # bytes above which the chunks of a text are rows of their own
PRIMES = (2147483647, 2147483629)
BASE = 1000003
SPACE_BYTES = b" \t\n\x0b\f\r"


def _powers(prime: int) -> np.ndarray:
    """BASE ** (CHUNK-1) ... BASE ** 0, each modulo ``prime``."""
    out, value = np.empty(CHUNK, np.int64), 1
    for i in range(CHUNK - 1, -1, -1):
        out[i], value = value, value * BASE % prime
    return out


POWERS = tuple(_powers(p) for p in PRIMES)


def chunk_hash(chunk: bytes) -> tuple[int, int]:
    """Polynomial hash of at most CHUNK bytes, one value per prime."""
    values = np.frombuffer(chunk, np.uint8).astype(np.int64)
    return tuple(int(values @ powers[CHUNK - len(chunk):]) % prime
                 for powers, prime in zip(POWERS, PRIMES, strict=True))


def combine(left: tuple[int, int], right: tuple[int, int], right_bytes: int) -> tuple[int, int]:
    """Hash of two adjacent pieces from the hashes of each."""
    return tuple((a * pow(BASE, right_bytes, prime) + b) % prime
                 for a, b, prime in zip(left, right, PRIMES, strict=True))


def chunks_of(text: str | None) -> Iterator[bytes]:
    """The text in UTF-8 without white space, CHUNK bytes at a time."""
    body = (text or "").encode("utf-8", "surrogatepass").translate(None, SPACE_BYTES)
    for start in range(0, len(body), CHUNK):
        yield body[start:start + CHUNK]


def packed(total: tuple[int, int]) -> int:
    return total[0] << 31 | total[1]


PARTS = pa.schema([("doc_id", pa.int64()), ("n_points", pa.int64()), ("n_bytes", pa.int64()),
                   ("text_sha256", pa.string()), ("fingerprint", pa.int64()), ("chunk", pa.int64()),
                   ("after", pa.int64()), ("content", pa.binary())])


def _text_parts(doc: int | None, text: str | None) -> Iterator[tuple]:
    """Rows of PARTS: one with the fingerprint of a text, or one for each chunk of
    a long text, with the number of bytes ``after`` it."""
    total, n_bytes, digest, chunks = (0, 0), 0, hashlib.sha256(), list(chunks_of(text))
    for chunk in chunks:
        n_bytes += len(chunk)
        digest.update(chunk)
    same = (doc, len(text or ""), n_bytes, digest.hexdigest())
    if n_bytes > LONG:
        for i, chunk in enumerate(chunks):
            yield *same, None, i, max(0, n_bytes - (i + 1) * CHUNK), chunk
    else:
        for chunk in chunks:
            total = combine(total, chunk_hash(chunk), len(chunk))
        yield *same, packed(total), None, None, None


def _part_batches(batches):
    for batch in batches:
        rows, size = [], 0
        for doc, text in zip(*batch.columns, strict=True):
            for row in _text_parts(doc.as_py(), text.as_py()):
                rows.append(row)
                size += len(row[-1] or b"")
                if size > LONG:
                    yield _batch(rows)
                    rows, size = [], 0
        if rows:
            yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), PARTS, strict=True)],
        schema=PARTS)


def _shifted_batches(batches):
    """The hash of each chunk, shifted by the bytes after it: its part of the sum."""
    for batch in batches:
        sums = [combine(chunk_hash(content.as_py()), (0, 0), after.as_py())
                for after, content in zip(*batch.columns[-2:], strict=True)]
        high, low = zip(*sums, strict=True) if sums else ((), ())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(high, pa.int64()), pa.array(low, pa.int64())],
                                         [*batch.schema.names[:-2], "high", "low"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``fingerprint``, size and digest of each text (doc_id, text)."""
    parts = stored(docs.mapInArrow(
        _part_batches, "doc_id long, n_points long, n_bytes long, text_sha256 string, fingerprint long, "
                       "chunk long, after long, content binary"), "text-parts")
    same = ["doc_id", "n_points", "n_bytes", "text_sha256"]
    sums = (parts.where("content is not null").repartition("text_sha256", "chunk")
            .select(*same, "chunk", "after", "content")
            .mapInArrow(_shifted_batches, "doc_id long, n_points long, n_bytes long, text_sha256 string, "
                                          "chunk long, high long, low long")
            # Rows that repeat key and text add equal sums; each gets its share back.
            .groupBy(same).agg(F.sum("high").alias("high"), F.sum("low").alias("low"),
                               F.count_if(F.col("chunk") == 0).alias("copies")))
    high, low = (F.expr(f"{name} div copies % {prime}") for name, prime in zip(("high", "low"), PRIMES, strict=True))
    long = stored(sums.select(*same, F.shiftleft(high, 31).bitwiseOR(low).alias("fingerprint"),
                              F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int"))))
                  .drop("col"), "long-fingerprints")
    return parts.where("content is null").select(long.columns).union(long)


def _chunk_batches(batches):
    for batch in batches:
        for text, mark, size in zip(*(batch.column(i) for i in range(3)), strict=True):
            parts = list(chunks_of(text.as_py()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([mark.as_py()] * len(parts), pa.int64()),
                 pa.array([size.as_py()] * len(parts), pa.int64()),
                 pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.binary())],
                ["fingerprint", "n_bytes", "chunk", "content"])


def _mixed_groups(docs: DataFrame, prints: DataFrame) -> DataFrame:
    """Fingerprints under which texts differ in some chunk."""
    group = ["fingerprint", "n_bytes"]
    shared = prints.groupBy(group).count().where("count > 1")
    members = join_counted(prints, shared, group, "count", "left_semi").select("doc_id", *group).distinct()
    return (docs.join(members, "doc_id").select("text", *group)
            .mapInArrow(_chunk_batches,
                        "fingerprint long, n_bytes long, chunk long, content binary")
            .groupBy(*group, "chunk").agg(F.min("content").alias("low"), F.max("content").alias("high"))
            .where("low != high").select(group).distinct().withColumn("mixed", F.lit(True)))


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``keep_id`` of its group's longest original (the smallest
    key among equals), ``group_size``, ``kept`` and the digest of its text."""
    docs = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    prints = fingerprints(docs)
    mixed = stored(_mixed_groups(docs, prints), "mixed-fingerprints")
    prints = (prints.join(mixed, ["fingerprint", "n_bytes"], "left")
              .withColumn("content", F.when(F.col("mixed"), F.col("text_sha256")).otherwise("")))
    group = ["fingerprint", "n_bytes", "content"]
    best = F.max(F.struct("n_points", (-F.col("doc_id")).alias("rank")))
    groups = prints.groupBy(group).agg((-best["rank"]).alias("keep_id"),
                                       F.count("*").alias("group_size"))
    return join_counted(prints, groups, group, "group_size").select(
        F.col("doc_id").alias(key), "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts that each document belongs to."""
    return exact_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
