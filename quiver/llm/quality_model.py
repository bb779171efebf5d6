"""Quality classifier: a factorisation machine over words and structure.

A text becomes hashed word frequencies, measures of its structure and its
length.  Besides a weight, each feature has a short vector, and every pair of
features interacts by the product of their vectors.  The sum over all pairs is
half of (square of the sum less sum of the squares), so scoring takes time in
proportion to the features, not to their pairs.

The model is fitted on at most ``TRAIN_ROWS`` labelled texts, whose features
reach the driver; every text is scored, in full, by the executors.  Null and
empty texts have all features at zero.  Without labels of both kinds each score
is the share of good labels, or one half.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.memory import Memory

BUCKETS = 512           # of hashed words
RANK = 6                # length of a feature's vector
TRAIN_ROWS = 10_000     # labelled texts used for fitting, at most
THRESHOLD = 0.3
EPOCHS = 40
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
STRUCTURE = 9

_bucket = Memory(lambda word: zlib.crc32(word.encode("utf-8", "surrogatepass")) % BUCKETS)


def features(text: str | None) -> np.ndarray:
    """Word frequencies by bucket, then structure: symbols, capitals, marks and
    line ends per byte, repeated lines, distinct words, mean word length, text
    length and number of words on a log scale."""
    out = np.zeros(BUCKETS + STRUCTURE, np.float32)
    words = (text or "").split()
    if not words:
        return out
    counts = np.bincount(list(map(_bucket.__getitem__, words)), minlength=BUCKETS)
    out[:BUCKETS] = counts / np.sqrt((counts * counts).sum())
    body = text.encode("utf-8", "surrogatepass")
    lines = [line for line in text.split("\n") if line]

    def share(some: bytes) -> float:
        return 1 - len(body.translate(None, some)) / len(body)

    out[BUCKETS:] = (10 * share(SYMBOLS), 2 * share(UPPER), 5 * share(b"!?.,;:"),
                     10 * share(b"\n"), 1 - len(set(lines)) / max(1, len(lines)),
                     len(set(words)) / len(words), len(body) / len(words) / 10,
                     np.log1p(len(body)) / 10, np.log1p(len(words)) / 10)
    return out


class FactorisationMachine:
    """Linear weights and low-rank pair weights with a logistic output."""

    def __init__(self, n_features: int, rank: int = RANK, seed: int = 7):
        random = np.random.default_rng(seed)
        self.values = [np.zeros(1), np.zeros(n_features),
                       random.normal(0, 0.05, (n_features, rank))]

    def raw(self, rows: np.ndarray) -> np.ndarray:
        bias, weights, vectors = self.values
        pairs = (rows @ vectors) ** 2 - (rows ** 2) @ (vectors ** 2)
        return bias + rows @ weights + pairs.sum(axis=1) / 2

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(rows), -30, 30)))

    def fit(self, rows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS,
            rate: float = 0.02, decay: float = 1e-4, batch: int = 256) -> FactorisationMachine:
        """Adam on the log-loss, in batches of a fixed random order."""
        random = np.random.default_rng(11)
        first = [np.zeros_like(v) for v in self.values]
        second = [np.zeros_like(v) for v in self.values]
        step = 0
        for _ in range(max(epochs, epochs * 1000 // max(1, len(rows)))):
            for part in np.array_split(random.permutation(len(rows)), -(-len(rows) // batch)):
                x, vectors = rows[part], self.values[2]
                error = (self.score(x) - labels[part]) / len(part)
                slopes = [error.sum(keepdims=True), x.T @ error,
                          x.T @ (error[:, None] * (x @ vectors)) - ((x ** 2).T @ error)[:, None] * vectors]
                step += 1
                for i, slope in enumerate(slopes):
                    slope = slope + decay * self.values[i]
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope ** 2
                    self.values[i] = self.values[i] - rate * (first[i] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
        return self


def _feature_batches(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            rows = [features(t).tobytes() for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.binary())],
                                             ["label", "row"])


def drawn(labelled: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame:
    """At most ``train_rows`` rows with a 0/1 ``label``, by a hash of all columns.

    With a key among these, copies of a text are drawn one by one, in proportion
    to their number.  Draw from the labels alone where texts lie elsewhere.
    """
    return labelled.where("label IN (0, 1)").orderBy(F.xxhash64(*labelled.columns)).limit(train_rows)


def fit(labelled: DataFrame, train_rows: int = TRAIN_ROWS) -> FactorisationMachine:
    """A model from rows with ``text`` and a 0/1 ``label``; see :func:`drawn`."""
    return fit_all(drawn(labelled, train_rows))


def fit_all(labelled: DataFrame) -> FactorisationMachine:
    """A model from all rows of a sample; their features reach the driver."""
    sample = (labelled.select(F.col("label").cast("int").alias("label"), F.col("text").cast("string").alias("text"))
              .mapInArrow(_feature_batches, "label int, row binary").toPandas()
              .sort_values(["label", "row"], ignore_index=True))
    model, labels = FactorisationMachine(BUCKETS + STRUCTURE), sample.label.to_numpy(float)
    if len(set(labels)) < 2:
        share = np.clip(labels.mean() if len(labels) else 0.5, 1e-9, 1 - 1e-9)
        model.values = [np.log([share / (1 - share)]), *(np.zeros_like(v) for v in model.values[1:])]
        return model
    rows = np.frombuffer(b"".join(sample.row), np.float32).reshape(len(sample), -1)
    return model.fit(rows, labels)


def quality_score(docs: DataFrame, model: FactorisationMachine, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Probability that each text is a good one."""
    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = np.stack([features(t) for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(model.score(rows))],
                                                 ["doc_id", "score"])
    return (docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string"))
            .mapInArrow(run, "doc_id long, score double").withColumnRenamed("doc_id", key))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select(
        "doc_id", F.col("quality").alias("label"))
    hold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    # The drawn labels are at most TRAIN_ROWS rows; texts stay where they are.
    model = fit_all(docs.join(F.broadcast(drawn(labels.where(~hold))), "doc_id").select("text", "label"))
    return quality_score(docs, model).select(
        "doc_id", hold.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
