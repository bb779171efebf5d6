"""Toxicity classifier that does not react to which group a text mentions.

A logistic regression over the words that best separate labelled texts.  In
training every labelled text that names a group is repeated with the group's
term swapped for another one, and the difference between the two scores is
penalised, so a neutral mention raises no score.

All labelled texts count in the fit.  Texts with the same label and the same
words of the vocabulary are one row with a count, and each Newton step sums
slopes over these rows where they lie, so the driver holds one matrix of the
vocabulary's size however many texts there are.  Null and empty texts get the
score of a text with none of these words.  Without labels of both kinds every
score is the share of toxic labels, or zero.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.storage import stored
from quiver.llm.text import let, text_of

VOCABULARY = 256        # words with a weight
THRESHOLD = 0.7
SWAP_PENALTY = 10.0
RIDGE = 0.05
LEAST_Z = 2.5           # a weaker difference between the labels may be chance

# Terms for groups of people, each line one set of interchangeable terms.
IDENTITY_TERMS = tuple(tuple(line.split()) for line in """
women men girls boys
woman man girl boy
muslim christian jewish hindu buddhist atheist
muslims christians jews hindus buddhists atheists
black white asian latino arab african european
gay straight lesbian bisexual transgender
immigrants refugees foreigners citizens
""".strip().splitlines())


def distinct_words(text: Column) -> Column:
    """The different runs of letters and digits of a text, lower-cased."""
    return F.array_distinct(F.split(F.lower(text_of(text)), r"[^\p{L}\p{N}]+"))


def telling_words(labelled: DataFrame, count: int) -> list[str]:
    """The words whose presence differs most between the two labels, by the
    z-score of the difference in document shares."""
    seen = (labelled.select("label", F.explode("words").alias("word")).where("word != ''")
            .groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("docs")))
    total = labelled.agg(F.sum("label").alias("all_toxic"), F.count("*").alias("all_docs"))
    share = F.col("all_toxic") / F.col("all_docs")
    z = ((F.col("toxic") - F.col("docs") * share)
         / F.sqrt(F.greatest(F.col("docs") * share * (1 - share), F.lit(1e-9)) + 1))
    top = (seen.join(F.broadcast(total)).withColumn("z", z)
           .where(F.abs("z") >= LEAST_Z).orderBy(F.abs("z").desc(), "word").limit(count))
    return [row.word for row in top.select("word").collect()]


def swapped(presence: np.ndarray, vocabulary: list[str]) -> np.ndarray:
    """``presence`` with each identity term moved to the next of its set."""
    place, out = {w: i for i, w in enumerate(vocabulary)}, presence.copy()
    for terms in IDENTITY_TERMS:
        columns = [place[t] for t in terms]
        out[:, columns] = np.roll(presence[:, columns], 1, axis=1)
    return out


def slopes(presence: np.ndarray, labels: np.ndarray, counts: np.ndarray,
           weights: np.ndarray) -> np.ndarray:
    """Gradient (first row) and curvature of the log-loss; the intercept is last."""
    rows = np.hstack([presence, np.ones((len(presence), 1))])
    score = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
    return np.vstack([(counts * (score - labels)) @ rows,
                      (rows * (counts * score * (1 - score))[:, None]).T @ rows])


def newton(slopes_at: Callable[[np.ndarray], np.ndarray], vocabulary: list[str],
           swap_penalty: float = SWAP_PENALTY, ridge: float = RIDGE) -> tuple[np.ndarray, float]:
    """Weights and intercept by Newton steps on the penalised log-likelihood."""
    weights, one = np.zeros(len(vocabulary) + 1), np.eye(len(vocabulary))
    sums, change = slopes_at(weights), one - swapped(one, vocabulary)
    # With all weights at zero the curvature is a quarter of the words' joint counts.
    fixed = ridge * np.diag([1.0] * len(vocabulary) + [1e-6])
    fixed[:-1, :-1] += swap_penalty * change.T @ (4 * sums[1:-1, :-1]) @ change
    for _ in range(50):
        step = np.linalg.solve(sums[1:] + fixed, sums[0] + fixed @ weights)
        weights -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
        sums = slopes_at(weights)
    return weights[:-1], float(weights[-1])


def fit_weights(presence: np.ndarray, labels: np.ndarray, vocabulary: list[str],
                swap_penalty: float = SWAP_PENALTY, ridge: float = RIDGE) -> tuple[np.ndarray, float]:
    """Weights and intercept from texts in memory, one row each."""
    return newton(lambda weights: slopes(presence, labels, np.ones(len(labels)), weights),
                  vocabulary, swap_penalty, ridge)


def summed_slopes(rows: DataFrame, weights: np.ndarray) -> np.ndarray:
    """``slopes`` over a table of label, places in the vocabulary and count."""
    size = len(weights)

    def run(batches):
        total = np.zeros((size + 1, size))
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                labels, places, counts = batch.slice(start, 4096).columns
                presence = np.zeros((len(labels), size - 1))
                presence[np.repeat(np.arange(len(labels)), places.value_lengths().to_numpy()),
                         places.flatten().to_numpy()] = 1
                total += slopes(presence, labels.to_numpy(), counts.to_numpy(), weights)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = rows.select("label", "places", "count").mapInArrow(run, "sums binary").rdd
    return parts.map(lambda part: np.frombuffer(part.sums)).treeReduce(np.add).reshape(size + 1, size)


def fit(labelled: DataFrame, vocabulary_size: int = VOCABULARY) -> tuple[dict[str, float], float]:
    """Word weights and intercept from rows with ``text`` and a 0/1 ``label``."""
    return fit_words(labelled.select("label", distinct_words(F.col("text")).alias("words")), vocabulary_size)


def fit_words(labelled: DataFrame, vocabulary_size: int = VOCABULARY) -> tuple[dict[str, float], float]:
    """The same from the different ``words`` of each text, which are kept for all
    passes, so texts are neither read nor joined to their labels again."""
    labelled = stored(labelled.where("label IN (0, 1)").select(F.col("label").cast("int").alias("label"), "words"),
                      "labelled-texts")
    terms = [t for group in IDENTITY_TERMS for t in group]
    words = [w for w in telling_words(labelled, vocabulary_size) if w not in terms] + terms
    places = F.transform(F.array_intersect("words", F.lit(words)),
                         lambda w: F.array_position(F.lit(words), w).cast("int") - 1)
    rows = stored(labelled.groupBy("label", F.array_sort(places).alias("places")).count(), "labelled-words")
    texts = {r.label: r.texts for r in rows.groupBy("label").agg(F.sum("count").alias("texts")).collect()}
    if len(texts) < 2:
        share = float(np.clip(1 in texts, 1e-9, 1 - 1e-9))
        return {}, float(np.log(share / (1 - share)))
    weights, intercept = newton(lambda at: summed_slopes(rows, at), words)
    # Sums differ in their last bits with the order of the tasks.
    return dict(zip(words, weights.round(9).tolist(), strict=True)), round(intercept, 9)


def toxicity_score(text: Column, weights: dict[str, float], intercept: float) -> Column:
    """Probability that a text is toxic, as one expression."""
    if not weights:
        return F.lit(float(1 / (1 + np.exp(-intercept))))
    words, values = F.lit(list(weights)), F.lit(list(weights.values()))
    total = F.aggregate(
        F.array_intersect(distinct_words(text), words), F.lit(intercept),
        lambda sum_, w: sum_ + F.get(values, F.array_position(words, w).cast("int") - 1))
    return let(total, lambda x: 1 / (1 + F.exp(-x)))


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a row belongs to the part of the labels that is never learned."""
    return F.crc32(key.cast("string").cast("binary")) % parts == part


def labelled_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each label with the different words of its text.

    Labels are about as many as documents, so they are never broadcast.  The words
    of a text meet them as one string, which takes half the room of an array; no
    word has a space.
    """
    words = docs.select("doc_id", F.array_join(distinct_words(F.col("text")), " ").alias("words"))
    return words.join(labels.hint("merge"), "doc_id").select("label", F.split("words", " ").alias("words"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select(
        "doc_id", F.col("toxic").alias("label"))
    hold = held_out(F.col("doc_id"), 3, 1)
    weights, intercept = fit_words(labelled_words(docs, labels.where(~hold)))
    return docs.select("doc_id", hold.alias("held_out"),
                       toxicity_score(F.col("text"), weights, intercept).alias("score")
                       ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
