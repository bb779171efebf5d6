"""Column expressions for words, lines and word shingles of a text.

A word is a run of characters other than the six ASCII spaces
(``[^\\x20\\x09-\\x0D]+``).  A null text counts as an empty one everywhere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often
    ``body`` mentions it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_of(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def words_of(text: Column) -> Column:
    """The words of a text in order, as an array (empty without words)."""
    empty = F.array().cast("array<string>")
    return let(F.btrim(text_of(text), F.lit(SPACES)),
               lambda t: F.when(t == "", empty).otherwise(F.split(t, SPACE_RUN)))


def count_words(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def shingle_hashes(words: Column, width: int) -> Column:
    """A 64-bit hash of each run of ``width`` words, in order; a text with
    fewer words than that has its whole sequence as its only run."""
    def run(_, i):
        return F.xxhash64(*[F.get(words, i + k) for k in range(width)])
    n = F.size(words)
    runs = F.transform(words, run)
    return F.slice(runs, F.lit(1), F.greatest(n - (width - 1), F.least(n, F.lit(1))))
