"""SentencePiece BPE encoding with a prefix table, and decoding.

For every prefix of a chunk exactly one vocabulary piece can end its encoding.
The table stores that piece: an automaton reports the pieces that end at each
position, and a piece is right where it is compatible with the last piece of
the shorter prefix, that is where the two together encode as themselves.  The
ids are then read backwards.  No merge queue is kept, and the work is linear in
the text.

A piece never continues past a word into the next space, so texts are encoded
chunk by chunk and chunks seen before are remembered.  Null texts are empty and
have no ids; characters outside the vocabulary become byte pieces.
"""

from __future__ import annotations

import hashlib
import os
import re
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.memory import Memory

SPACE = "▁"
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
NEVER = float("-inf")
MODEL = "piece_bpe_32k.model"


class PieceCodec:
    """Encoder and decoder for one BPE model file."""

    def __init__(self, model_file: str):
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.pieces = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.scores = {self.pieces[i]: model.get_score(i) for i in plain}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = [p.replace(SPACE, " ").encode() for p in self.pieces]
        for value, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([value])
        for i in range(size):
            if model.is_control(i):
                self.bytes[i] = b""
            elif model.is_unknown(i):
                self.bytes[i] = " ⁇ ".encode()
        self.matches = ahocorasick.Automaton()
        for i in plain:
            self.matches.add_word(self.pieces[i], (i, len(self.pieces[i])))
        self.matches.make_automaton()
        self.merges = Memory(self._merge_history)
        self.compatible = Memory(self._fit)
        self.cuts = self._cuts()
        self.words = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.word_ids = Memory(self._encode_word)

    def _cuts(self) -> re.Pattern:
        """Where a word can be cut because no piece reaches across: between a
        letter or digit and a punctuation mark, and around line ends."""
        pairs = {pair for piece in self.ids for pair in zip(piece, piece[1:])}
        marks = {b for a, b in pairs if a.isalnum()}
        places = ["(?<=[^\\W_])(?=[" + "".join(c for c in ".,;:!?" if c not in marks) + "])"]
        if not any("\n" in piece for piece in self.ids):
            places += ["(?<=\n)", "(?=\n)"]
        return re.compile("|".join(places).replace("(?<=[^\\W_])(?=[])", "(?!)"))

    def _merge_history(self, piece: int) -> tuple[list, list, list]:
        """How BPE builds a piece from its characters: the score of each merge,
        and the first and the last part before each merge and at the end.  The
        scores end with -inf, or with None where other parts remain."""
        parts, scores, firsts, lasts = list(self.pieces[piece]), [], [], []
        while True:
            firsts.append(parts[0])
            lasts.append(parts[-1])
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.scores), default=None)
            if best is None:
                return scores + [NEVER if len(parts) == 1 else None], firsts, lasts
            scores.append(best[0])
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _fit(self, pair: tuple[int, int]) -> bool:
        """Whether two adjacent pieces stay as they are: each side merges on its
        own until a merge across the border would come first."""
        (left, _, lasts), (right, firsts, _) = self.merges[pair[0]], self.merges[pair[1]]
        if left[-1] is None or right[-1] is None:
            return False
        i = j = 0
        while True:
            across = self.scores.get(lasts[i] + firsts[j], NEVER)
            if across > left[i] and across >= right[j] and across > NEVER:
                return False
            if left[i] == right[j] == NEVER:
                return True
            if left[i] >= right[j]:
                i += 1
            else:
                j += 1

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        last: list[tuple[int, int] | None] = [None] * (len(chunk) + 1)
        for end, match in self.matches.iter(chunk):
            if last[end + 1] is None:
                before = last[end + 1 - match[1]]
                if (self.merges[match[0]][0][-1] is not None if before is None
                        else self.compatible[before[0], match[0]]):
                    last[end + 1] = match
        ids: list[int] = []
        end = len(chunk)
        while end:
            if last[end] is None:
                ids += [self.byte_ids[b] for b in reversed(chunk[end - 1].encode())]
                end -= 1
            else:
                ids.append(last[end][0])
                end -= last[end][1]
        return tuple(reversed(ids))

    def _encode_word(self, word: str) -> tuple[int, ...]:
        parts = [part for part in self.cuts.split(word) if part]
        if len(parts) == 1:
            return self.encode_chunk(word)
        return tuple(chain.from_iterable(map(self.word_ids.__getitem__, parts)))

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        text = self.model.normalize(text)
        if not self.words:
            return list(self.encode_chunk(text))
        words = WORD.findall(text)
        return list(chain.from_iterable(map(self.word_ids.__getitem__, words)))

    def decode(self, ids: list[int]) -> str:
        """The text without the space that encoding puts before it."""
        text = b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if ids and self.pieces[ids[0]].startswith(SPACE) else text


_codecs: dict[str, PieceCodec] = {}


def codec_for(model_file: str) -> PieceCodec:
    """This process's codec for a model file, built on first use."""
    if model_file not in _codecs:
        _codecs[model_file] = PieceCodec(model_file)
    return _codecs[model_file]


def encode_documents(docs: DataFrame, model_file: str, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """``ids`` of each text and the text ``decoded`` from them."""
    def run(batches):
        codec = codec_for(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = [codec.encode(t) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.list_(pa.int32())),
                     pa.array(map(codec.decode, ids), pa.string())], ["doc_id", "ids", "decoded"])
    return (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string"))
            .mapInArrow(run, "doc_id long, ids array<int>, decoded string")
            .withColumnRenamed("doc_id", key))


def token_digests(encoded: DataFrame, key: str = "doc_id") -> DataFrame:
    """Length and digests of encoded documents."""
    return encoded.select(
        key, F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def model_path(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)


def piece_round_trip(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the piece vocabulary and decoded again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return token_digests(encode_documents(docs, model_path(tokenizer_dir)))
