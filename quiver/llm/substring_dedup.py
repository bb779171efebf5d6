"""Removal of passages that an earlier document already has.

A byte goes when some string of ``length`` bytes that covers it also starts in a
document with a smaller key.  Comparing all suffixes of a corpus would move it
many times over, so each string is filed under an anchor: the ``GRAM`` bytes in
it with the least hash.  Equal strings have equal anchors, and neighbouring
strings mostly share one, so a document is a short list of anchors.  Where a
phrase is said over and over, up to ``REPEATS`` places of its anchor count as one.

1. Anchors found in one document only are dropped.
2. Around the others, the strings filed there are brought together by anchor.
   Where all documents agree, the smallest key has them first.  Elsewhere the
   suffixes are sorted (see ``suffix_sort``), and equal ones form a group whose
   smallest key has it first.
3. The byte ranges found go back to their documents and are cut out.

An anchor found in more than ``CROWD`` places would fill one task.  Its equal
surroundings are combined before they are shuffled, and the strings in those
that differ are grouped by themselves, so no task holds a whole crowd.

Texts are UTF-8 bytes; null texts are empty, and texts below ``length`` bytes
lose nothing.  Among rows with the same key nothing is removed on each other's
account; ranges carry a checksum of their text, so each row loses only its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiver.llm.storage import stored
from quiver.llm.suffix_sort import sort_suffixes

LENGTH = 50
GRAM = 20
CROWD = 10_000          # places of one anchor whose strings are sorted in one task
REPEATS = 16            # neighbouring places of one anchor that are taken together
BLOCK = 1 << 22         # bytes hashed at once
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
PLACE_BITS = np.uint64(24)


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse, modulo 2 ** 64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.concatenate([[np.uint64(1)], np.full(BLOCK + LENGTH, b)]).cumprod(dtype=np.uint64)
                 for b in (BASE, inverse))


POWERS, INVERSES = _powers()


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of GRAM bytes, from running sums."""
    sums = np.zeros(len(data) + 1, np.uint64)
    terms = data.astype(np.uint64)
    terms += np.uint64(1)
    terms *= POWERS[:len(data)]
    np.cumsum(terms, out=sums[1:])
    mixed = sums[GRAM:] - sums[:-GRAM]
    mixed *= INVERSES[:len(mixed)]
    mixed ^= mixed >> np.uint64(32)
    mixed *= MIX
    mixed ^= mixed >> np.uint64(29)
    return mixed


def anchors(body: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per anchor: its hash, and the first and last start of its strings."""
    found = []
    for start in range(0, max(0, len(body) - length + 1), BLOCK):
        data = np.frombuffer(body, np.uint8, min(BLOCK + length - 1, len(body) - start), start)
        hashes = gram_hashes(data)
        least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        width, span = length - GRAM + 1, 1
        while span < width:                         # least of ``width`` neighbours
            shift = min(span, width - span)
            least = np.minimum(least[:-shift], least[shift:])
            span += shift
        first = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        name = hashes[(least[first] & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)]
        new = np.append(True, name[1:] != name[:-1])
        if not new.all():                           # the same gram again, as in "ha ha ha"
            at = np.arange(len(name))
            again = at - np.maximum.accumulate(np.where(new, at, 0))
            keep = new | (again % REPEATS == 1)
            name, first = name[keep], first[keep]
        found.append((name.view(np.int64), first + start, np.append(first[1:], len(least)) - 1 + start))
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _anchor_batches(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            lists = [anchors(_body(t))[0] for t in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lists, pa.list_(pa.int64()))],
                                             ["doc_id", "anchors"])


def _body(text) -> bytes:
    return (text.as_py() or "").encode("utf-8", "surrogatepass")


def _pack_batches(batches):
    """Texts travel compressed."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([pack(_body(t)) for t in batch.column(1)], pa.binary())],
            ["doc_id", "body"])


def _context_batches(batches):
    """The bytes around each shared anchor of a document, many documents to a
    batch."""
    unpack = zstandard.ZstdDecompressor().decompress

    def joined(rows):
        *numbers, context = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [*(pa.array(np.concatenate(column)) for column in numbers),
             pa.array(list(chain.from_iterable(context)), pa.binary())],
            ["anchor", "doc_id", "sum", "start", "context"])

    for batch in batches:
        rows, size = [], 0
        for doc, body, shared in zip(*batch.columns, strict=True):
            body = unpack(body.as_py())
            hashes, first, last = anchors(body)
            shared = np.sort(shared.values.to_numpy())
            keep = shared[np.searchsorted(shared[:-1], hashes)] == hashes
            first, last = first[keep], last[keep]
            rows.append((hashes[keep], np.full(len(first), doc.as_py(), np.int64),
                         np.full(len(first), zlib.crc32(body), np.int64), first,
                         [body[a:b + LENGTH] for a, b in zip(first.tolist(), last.tolist(), strict=True)]))
            size += len(body)
            if size >= BLOCK // 4:
                yield joined(rows)
                rows, size = [], 0
        if rows:
            yield joined(rows)


def earlier_strings(contexts: list[bytes], keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """The strings that several ``contexts`` have: the number of the context,
    the offset in it, and the smallest of the contexts' ``keys`` with it."""
    sizes = np.array([len(c) for c in contexts], np.int64)
    counts = sizes - LENGTH + 1
    source = np.repeat(np.arange(len(contexts)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(np.cumsum(sizes) - sizes, counts) + offset
    order, group = sort_suffixes(b"".join(contexts) + bytes(LENGTH + 8), starts, LENGTH)
    begins = np.flatnonzero(np.diff(group, prepend=-1))
    least = np.minimum.reduceat(keys[source[order]], begins)
    several = np.diff(np.append(begins, len(group))) > 1
    found = np.flatnonzero(several[group])
    return source[order[found]], offset[order[found]], least[group[found]]


def whole_anchors(batches, size: int = BLOCK) -> Iterator[pa.Table]:
    """Rows in order of their anchors, in tables of about ``size`` bytes that hold
    each anchor whole."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        if held.nbytes >= size:
            anchor = held.column(0).to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            if cut:
                yield held[:cut]
                held = held[cut:]
    if held is not None and len(held):
        yield held


def _span_batches(batches):
    """Byte ranges that an earlier document has, from contexts sorted by anchor."""
    for table in whole_anchors(batches):
        yield from _spans(table)


def _spans(table: pa.Table) -> Iterator[pa.RecordBatch]:
    anchor, docs, sums, starts = (table.column(i).to_numpy() for i in range(4))
    context = table.column(4).combine_chunks().dictionary_encode()
    code, sizes = context.indices.to_numpy(), pc.binary_length(context.dictionary).to_numpy()
    owner = np.full(len(sizes), np.iinfo(np.int64).max)
    np.minimum.at(owner, code, docs)
    later = owner[code] < docs
    spans = [(docs[later], sums[later], starts[later], starts[later] + sizes[code[later]])]

    anchor_of = np.empty(len(sizes), np.int64)
    anchor_of[code] = anchor
    _, group, contexts = np.unique(anchor_of, return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(contexts[group] > 1)     # contexts that differ around one anchor
    if len(mixed):
        source, offset, least = earlier_strings(context.dictionary.take(pa.array(mixed)).to_pylist(),
                                                owner[mixed])
        use = least < owner[mixed][source]          # else only its copies lose the string, above
        by = np.argsort(source[use], kind="stable")
        source, offset = source[use][by], offset[use][by]
        place = np.full(len(sizes), -1)
        place[mixed] = np.arange(len(mixed))
        rows = np.flatnonzero((place[code] >= 0) & ~later)
        low = np.searchsorted(source, place[code[rows]])
        counts = np.searchsorted(source, place[code[rows]], "right") - low
        each = np.repeat(rows, counts)
        at = starts[each] + offset[np.arange(len(each)) + np.repeat(low - np.cumsum(counts) + counts, counts)]
        spans.append((docs[each], sums[each], at, at + LENGTH))
    doc, total, start, end = (np.concatenate(column) for column in zip(*spans, strict=True))
    by = np.lexsort((start, total, doc))
    doc, total, start, end = doc[by], total[by], start[by], end[by]
    # A string that begins inside the one before it extends it.
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (total[1:] != total[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    if len(first):
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, (doc[first], total[first], start[first], np.maximum.reduceat(end, first)))],
            ["doc_id", "sum", "start", "end"])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and adjacent ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _cut_batches(batches):
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        rows = []
        for doc, body, spans in zip(*batch.columns, strict=True):
            body, ranges, kept, at = unpack(body.as_py()), [], [], 0
            if spans.is_valid:
                total, start, end = (column.to_numpy() for column in spans.values.flatten())
                own = total == zlib.crc32(body)
                ranges = merged(list(zip(start[own].tolist(), end[own].tolist(), strict=True)))
            for start, end in ranges:
                kept.append(body[at:start])
                at = end
            rest = b"".join([*kept, body[at:]])
            rows.append((doc.as_py(), len(body), len(body) - len(rest), len(ranges), rest))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), CUT.types, strict=True)],
                schema=CUT)


CUT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                 ("n_spans", pa.int64()), ("kept", pa.binary())])


def crowded_spans(contexts: DataFrame) -> DataFrame:
    """Byte ranges that an earlier document has, by aggregations alone."""
    same = ["anchor", "context"]
    contexts = stored(contexts, "crowd-contexts")
    owners = stored(contexts.groupBy(same).agg(F.min("doc_id").alias("owner")), "crowd-owners")
    strings = owners.select("*", F.explode(F.sequence(
        F.lit(0), F.octet_length("context") - LENGTH)).alias("offset")).withColumn(
        "string", F.substring("context", F.col("offset") + 1, F.lit(LENGTH)))
    least = strings.groupBy("string").agg(F.min("owner").alias("least"))
    earlier = (strings.join(least, "string").where("least < owner")
               .groupBy(same).agg(F.collect_list("offset").alias("offsets")))
    whole = F.array(F.struct(F.col("start"), (F.col("start") + F.octet_length("context")).alias("end")))
    some = F.transform("offsets", lambda at: F.struct(
        (F.col("start") + at).alias("start"), (F.col("start") + at + LENGTH).alias("end")))
    return (contexts.join(owners.join(earlier, same, "left"), same)
            .select("doc_id", "sum", F.explode(F.when(F.col("owner") < F.col("doc_id"), whole).otherwise(some))
                    .alias("span")).select("doc_id", "sum", "span.*"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   crowd: int = CROWD) -> DataFrame:
    """Each document with the bytes that are ``kept`` and counts of the rest."""
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    same = Window.partitionBy("anchor")
    shared = stored(docs.mapInArrow(_anchor_batches, "doc_id long, anchors array<long>")
              .select("doc_id", F.explode("anchors").alias("anchor"))
              .withColumn("several", F.min("doc_id").over(same) < F.max("doc_id").over(same))
              .withColumn("crowded", F.count("*").over(same) > crowd)
              .where("several").groupBy("doc_id", "crowded")
              .agg(F.collect_set("anchor").alias("anchors")), "anchors")
    packed = docs.mapInArrow(_pack_batches, "doc_id long, body binary")

    def contexts(anchors_of: DataFrame) -> DataFrame:
        return packed.join(anchors_of, "doc_id").select("doc_id", "body", "anchors").mapInArrow(
            _context_batches, "anchor long, doc_id long, sum long, start long, context binary")

    spans = (contexts(shared.where("not crowded")).repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_span_batches, "doc_id long, sum long, start long, end long"))
    crowds = shared.where("crowded")
    if not crowds.isEmpty():
        spans = spans.union(stored(crowded_spans(contexts(crowds)), "crowd-spans"))
    spans = stored(spans.groupBy("doc_id").agg(F.collect_list(F.struct("sum", "start", "end")).alias("spans")),
                   "spans")
    return (packed.join(spans, "doc_id", "left").select("doc_id", "body", "spans")
            .mapInArrow(_cut_batches, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("doc_id", key))


def without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once repeated passages are cut."""
    return remove_repeats(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
