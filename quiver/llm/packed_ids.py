"""Token ids in fixed-width packed files.

A file holds a header, blocks of BLOCK ids with each id in the fewest bits that
fit the vocabulary, and a footer with the offset of every block and the key and
first id of every document.  A reader finds any document from the footer and
unpacks only its blocks, with numpy alone.

Documents are range-partitioned by key, so files follow each other in key order
and each task holds one block and its footer in memory.  A retried task writes
a new file; only files named in the committed table of shards are read.  Null
texts are empty; every document ends with the end id, so none is without ids.
Documents without a key come first and stay without one; rows that share a key
are documents of their own.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from array import array

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quiver.llm.memory import Memory
from quiver.llm.storage import stored
from quiver.session import work_dir

BLOCK = 1 << 16
HEADER = struct.Struct("<4sII")             # magic, bits per id, ids per block
TAIL = struct.Struct("<QQQQ")               # ids, blocks, documents, those without a key
MAGIC = b"QIDS"
END_ID = 1
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PLAIN = re.compile(f"([{LETTERS}A-ZÀ-ÖØ-Þ]+)([.,;:!?]*)")
VOCABULARY = "word_bpe_49k.json"


def bits_for(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` with ``bits`` bits each, lowest bit first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    flags = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(flags.astype(np.uint8), bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits == 16:
        return np.frombuffer(data, "<u2", count).astype(np.uint32)
    flags = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little")
    return flags.reshape(count, bits) @ (1 << np.arange(bits, dtype=np.uint32))


class PackedWriter:
    """Writes documents' ids to an open binary stream."""

    def __init__(self, stream, vocabulary: int):
        self.stream, self.bits = stream, bits_for(vocabulary)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = self.n_keyless = 0
        self.offsets: list[int] = []
        self.keys: list[int] = []
        self.starts: list[int] = []
        self.position = stream.write(HEADER.pack(MAGIC, self.bits, BLOCK))

    def add(self, key: int | None, ids: np.ndarray) -> None:
        if key is None:
            if self.n_keyless < len(self.keys):
                raise ValueError("documents without a key come first")
            self.n_keyless += 1
        self.keys.append(key or 0)
        self.starts.append(self.n_ids)
        self.n_ids += len(ids)
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK:
            self._write(np.concatenate(self.waiting))

    def _write(self, ids: np.ndarray, rest: bool = False) -> None:
        whole = len(ids) if rest else len(ids) // BLOCK * BLOCK
        for start in range(0, whole, BLOCK):
            self.offsets.append(self.position)
            self.position += self.stream.write(pack(ids[start:min(start + BLOCK, whole)], self.bits))
        self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def finish(self) -> None:
        if self.n_waiting:
            self._write(np.concatenate(self.waiting), rest=True)
        for column in (self.offsets, self.keys, self.starts):
            self.stream.write(np.array(column, "<i8").tobytes())
        self.stream.write(TAIL.pack(self.n_ids, len(self.offsets), len(self.keys), self.n_keyless))


class PackedReader:
    """Random access to the documents of a packed file."""

    def __init__(self, source):
        self.source, size = source, source.size()
        magic, self.bits, self.block = HEADER.unpack(source.read_at(HEADER.size, 0))
        if magic != MAGIC:
            raise ValueError("not a packed id file")
        self.n_ids, n_blocks, n_docs, self.n_keyless = TAIL.unpack(source.read_at(TAIL.size, size - TAIL.size))
        n_bytes = 8 * (n_blocks + 2 * n_docs)
        table = np.frombuffer(source.read_at(n_bytes, size - TAIL.size - n_bytes), "<i8")
        self.offsets, self.keys, starts = np.split(table, [n_blocks, n_blocks + n_docs])
        self.starts = np.append(starts, self.n_ids)
        self.held: tuple[int, np.ndarray | None] = (-1, None)

    def _block(self, number: int) -> np.ndarray:
        if self.held[0] != number:
            count = min(self.block, self.n_ids - number * self.block)
            data = self.source.read_at((count * self.bits + 7) // 8, int(self.offsets[number]))
            self.held = (number, unpack(data, self.bits, count))
        return self.held[1]

    def ids(self, document: int) -> np.ndarray:
        start, end = int(self.starts[document]), int(self.starts[document + 1])
        parts = [self._block(b)[max(0, start - b * self.block):end - b * self.block]
                 for b in range(start // self.block, -(-end // self.block))]
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)


class WordEncoder:
    """A tokenizers file applied word by word.

    The vocabulary drops white space and splits there, and between letters and
    marks, so a word has the same ids in any text.  Plain words go straight to
    the library's BPE model; everything else takes its whole pipeline.
    """

    def __init__(self, vocabulary_file: str):
        self.tokenizer = Tokenizer.from_file(vocabulary_file)
        self.model = self.tokenizer.model
        self.vocabulary = self.tokenizer.get_vocab_size()
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.as_bytes = str.maketrans({c: split(c)[0][0] for c in LETTERS})
        self.known = Memory(self._word)

    def _word(self, word: str) -> bytes:
        found = PLAIN.fullmatch(word)
        if not found:
            batch = self.tokenizer.encode_batch_fast([word], add_special_tokens=False)
            return np.array(batch[0].ids, "<u4").tobytes()
        letters, marks = found.groups()
        if marks or letters != letters.lower():
            return self.known[letters.lower()] + (self.known[marks] if marks else b"")
        tokens = self.model.tokenize(letters.translate(self.as_bytes))
        return array("I", [t.id for t in tokens]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        words = (text or "").replace("\n", " ").split(" ")
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


_encoders: dict[str, WordEncoder] = {}


def encoder_for(vocabulary_file: str) -> WordEncoder:
    if vocabulary_file not in _encoders:
        _encoders[vocabulary_file] = WordEncoder(vocabulary_file)
    return _encoders[vocabulary_file]


def write_ids(docs: DataFrame, folder: str, vocabulary_file: str, end_id: int = END_ID,
              key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode ``docs`` into packed files under ``folder``, in key order.

    Returns the table of shards: number, path, ids, documents and the number of
    ids in all shards before.
    """
    def run(batches):
        encoder = encoder_for(vocabulary_file)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        number, end = TaskContext.get().partitionId(), np.array([end_id], np.uint32)
        name = f"shard-{number:05d}-{uuid.uuid4().hex[:8]}.ids"
        with store.open_output_stream(f"{root}/{name}") as stream:
            writer = PackedWriter(stream, encoder.vocabulary)
            for batch in batches:
                for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                    writer.add(doc.as_py(), np.concatenate([encoder.encode(text.as_py()), end]))
            writer.finish()
        yield pa.RecordBatch.from_pylist([{
            "shard": number, "path": f"{folder}/{name}", "n_ids": writer.n_ids,
            "n_docs": len(writer.keys)}])

    shards = stored(
        docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(run, "shard long, path string, n_ids long, n_docs long"), "id-shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_ids(shards: DataFrame) -> DataFrame:
    """Place, length and checksum of every document in the packed files."""
    def run(batches):
        for batch in batches:
            for shard in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(shard["path"])
                with store.open_input_file(path) as source:
                    reader = PackedReader(source)
                    sums = [zlib.crc32(reader.ids(i).astype("<u4").tobytes())
                            for i in range(len(reader.keys))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(reader.keys, mask=np.arange(len(sums)) < reader.n_keyless), pa.array(reader.starts[:-1] + shard["first_id"]),
                     pa.array(np.diff(reader.starts)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (shards.repartition(max(1, shards.count()), "shard")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def packed_token_ids(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's ids written to packed files and read back."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return read_ids(write_ids(docs, work_dir(spark, "ids"), vocabulary))
