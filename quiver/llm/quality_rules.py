"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a Column expression over the text, and every rule is a row of
``RULES``: a measure with the range it may take.  ``apply_rules`` turns the
table into a single ``select``, so the filter is one pass over the documents
with no shuffle and no user function.

Empty and null texts have no words, fail the base rule and are not kept.
Repeated rows are judged alike; columns other than the key and the text are
never read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.text import SPACES, let, shingle_hashes, text_of, words_of

SYMBOLS = "#*$%&|<>"
FEW = 16

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = ("a an and are as at be by for from in is it of on or that the this to was with "
              "dans de des du en est et la le les par pas pour que qui sur un une "
              "auf das dem den der die ein eine ist mit nicht sich und von zu "
              "con del el es los las no por se su una").split()


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``low`` and ``high``, both included."""

    measure: str
    low: float = float("-inf")
    high: float = float("inf")


BASE_RULES = (Rule("n_words", low=50), Rule("repeat_word_share", high=0.5))
RULES = (
    Rule("mean_word_chars", low=2, high=15),
    Rule("symbols_per_word", high=0.1),
    Rule("duplicate_line_share", high=0.5),
    Rule("stop_words", low=2),
)


def _repeat_words(words: Column) -> Column:
    """Words inside a three-word window that occurs twice or more.

    A repeated window covers three words, less where the next one starts
    earlier.  Most texts repeat a handful of windows, which are looked up one
    by one; sorting (hash, position) finds the many of a repetitive text.
    """
    def covered(starts: Column) -> Column:
        return F.aggregate(
            F.transform(starts, lambda p, i: F.least(
                F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3)))),
            F.lit(0), lambda total, n: total + n)

    def twins(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (
            F.coalesce(F.get(ordered, i + 1)["h"] == x["h"], F.lit(False))
            | F.coalesce((i > 0) & (F.get(ordered, i - 1)["h"] == x["h"]), F.lit(False))))

    def placed(hashes: Column) -> Column:
        return F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))

    def starts(hashes: Column, repeated: Column) -> Column:
        found = F.when(
            F.size(repeated) <= FEW,
            F.filter(placed(hashes), lambda x: F.array_contains(repeated, x["h"]))
        ).otherwise(let(F.sort_array(placed(hashes)), twins))
        return F.sort_array(F.transform(found, lambda x: x["i"]))

    def count(hashes: Column) -> Column:
        repeated = let(F.sort_array(hashes), lambda o: F.array_distinct(
            F.filter(o, lambda h, i: F.coalesce(F.get(o, i + 1) == h, F.lit(False)))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(let(repeated, lambda r: starts(hashes, r)), covered))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(
        let(shingle_hashes(words, 3), count)).cast("long")


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))


def _symbols(text: Column) -> Column:
    """How many characters of ``SYMBOLS`` there are: each is one byte, so the
    text loses as many bytes as it has symbols when they are taken out."""
    rest = text
    for symbol in SYMBOLS:
        rest = F.replace(rest, F.lit(symbol))
    return (F.octet_length(text) - F.octet_length(rest)).cast("long")


def measures(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and ratios of each text, one row per row of ``docs``."""
    def count(t: Column, w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.concat_ws("", w)).cast("long").alias("word_chars"),
            _symbols(t).alias("n_symbols"),
            _duplicate_lines(t).alias("lines"),
            _repeat_words(w).alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))).cast("long").alias("stop_words"))

    # One expression, so that no plan can split it and compute the words again.
    counted = docs.select(key, let(text_of(F.col(text)), lambda t: let(
        words_of(t), lambda w: count(t, w))).alias("m")).select(key, "m.*")
    some = F.greatest(F.col("n_words"), F.lit(1))
    return counted.select(
        key, "n_words", "word_chars", "n_symbols",
        F.col("lines.n_dup_lines").alias("n_dup_lines"), "n_repeat_words", "stop_words",
        (F.col("word_chars") / some).alias("mean_word_chars"),
        (F.col("n_symbols") / some).alias("symbols_per_word"),
        (F.col("n_repeat_words") / some).alias("repeat_word_share"),
        (F.col("lines.n_dup_lines") / F.greatest(F.col("lines.n_lines"), F.lit(1)))
        .alias("duplicate_line_share"))


def passes(rules) -> Column:
    """One boolean expression for a whole table of rules."""
    verdict = F.lit(True)
    for rule in rules:
        verdict = verdict & F.col(rule.measure).between(rule.low, rule.high)
    return verdict


def apply_rules(docs: DataFrame, key: str = "doc_id", text: str = "text",
                rules=RULES) -> DataFrame:
    """Measures of each document with ``base_failed`` and ``kept``."""
    return (measures(docs, key, text)
            .withColumn("base_failed", ~passes(BASE_RULES))
            .withColumn("kept", ~F.col("base_failed") & passes(rules)))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return apply_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "mean_word_chars", "symbols_per_word", "duplicate_line_share",
        "stop_words")
