"""Documents rearranged so that a model learns to fill in their middle.

A text is cut in three at the ends of units: a unit is a run of letters A-Z or
any other single character.  Most texts are written with the middle last, after
a mark for each part; the others stay as they are.

Places are found on 64-bit words of the UTF-8 bytes.  Arithmetic on eight bytes
at once marks those that end a unit, a bit count per word and its running sum
find the word of the k-th mark, and the mark is then resolved inside that word.

What happens to a document depends on its key and ``seed`` alone, so reruns agree.
Null texts are empty.  Empty texts and texts that hold one of the marks stay plain;
null keys are drawn like an empty key, and rows that repeat a key are cut by the
same draw.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
REARRANGED = 90         # percent of texts that are cut
SUFFIX_FIRST = 20       # percent of these that begin with the suffix
HIGH = np.uint64(0x8080808080808080)
LOW7 = np.uint64(0x7F7F7F7F7F7F7F7F)


def _each(byte: int) -> np.uint64:
    return np.uint64(byte * 0x0101010101010101)


def _next_byte(flags: np.ndarray) -> np.ndarray:
    """Flags moved from each byte to the one before it."""
    moved = flags >> np.uint64(8)
    moved[:-1] |= flags[1:] << np.uint64(56)
    return moved


def unit_ends(data: bytes) -> np.ndarray:
    """Little-endian words of ``data`` with the high bit set in every byte that
    ends a unit."""
    words = np.frombuffer(data + bytes(-len(data) % 8), "<u8")
    lower = (words | _each(0x20)) & LOW7
    from_a, past_z = lower + _each(0x80 - ord("a")), lower + _each(0x7F - ord("z"))
    letter = from_a & ~past_z & ~words & HIGH
    inside = words & ~(words << np.uint64(1)) & HIGH            # continues a character
    ends = ~_next_byte(inside) & ~(letter & _next_byte(letter)) & HIGH
    if len(data) % 8:
        ends[-1] &= np.uint64((1 << 8 * (len(data) % 8)) - 1)
    return ends


def select(ends: np.ndarray, total: np.ndarray, k: int) -> int:
    """Bytes up to the end of unit ``k``, counted from 1; none for 0.  ``total``
    is the running count of marks in ``ends``."""
    if k == 0:
        return 0
    at = int(np.searchsorted(total, k))
    word = int(ends[at])
    for _ in range(k - 1 - (int(total[at - 1]) if at else 0)):
        word &= word - 1                                        # drops the lowest mark
    return 8 * at + (word & -word).bit_length() // 8


def draws(key, seed: int) -> list[int]:
    """Four numbers below 2 ** 32 for one document."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearrange(text: str, key, seed: int) -> tuple[int, str, int | None, int | None, str]:
    """(units, form, prefix length, middle length, output) of one document."""
    data = text.encode()
    ends = unit_ends(data)
    total = np.cumsum(np.bitwise_count(ends), dtype=np.int64)
    n = int(total[-1]) if data else 0
    first, second, form, order = draws(key, seed)
    if not data or form % 100 >= REARRANGED or any(mark in text for mark in MARKS):
        return n, "plain", None, None, text
    low, high = (select(ends, total, k) for k in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = (part.decode() for part in (data[:low], data[low:high], data[high:]))
    if order % 100 < SUFFIX_FIRST:
        form, head = "spm", SUFFIX + suffix + PREFIX + prefix
    else:
        form, head = "psm", PREFIX + prefix + SUFFIX + suffix
    return n, form, len(prefix), len(middle), head + MIDDLE + middle


def rearranged(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Per document: its units ``n``, the ``form`` (plain, psm or spm), the lengths
    of prefix and middle in characters, and the ``output`` to train on."""
    def run(batches):
        for batch in batches:
            rows = [rearrange(t or "", k, seed) for k, t in
                    zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)]
            columns = zip(*rows, strict=True) if rows else ((),) * 5
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, types)],
                ["key", "n", "form", "prefix_chars", "middle_chars", "output"])

    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return docs.mapInArrow(
        run, f"key {docs.schema['key'].dataType.simpleString()}, n long, form string, "
             "prefix_chars long, middle_chars long, output string").withColumnRenamed("key", key)


def restored(output: Column, form: Column) -> Column:
    """The original text, from what was made of it and its form."""
    parts = F.split(output, "|".join(MARKS))
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def training_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document as it is trained on, and as restored from that."""
    docs = rearranged(spark.read.parquet(f"{tables}/documents.parquet"))
    return docs.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
