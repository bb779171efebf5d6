"""Short fingerprints of texts whose likeness estimates the overlap of the texts.

One-permutation MinHash: each run of words is hashed once, and the highest bits
of the hash choose one of ``BINS`` bins, which keeps its least hash.  A bin that
stays empty borrows from a full one: it tries bins in an order of its own, the
same for all texts, and then takes the full bin that a hash ranks first.  Two
texts thus borrow alike, and each bin agrees with the probability of their
Jaccard similarity.

Of every bin only ``BITS`` low-order bits are stored, sixteen bins to a 64-bit
word.  Bins that differ agree by chance once in sixteen times; ``likeness``
takes that out.

Case of A-Z does not count.  A text with fewer words than a run has its whole
sequence as its only run; null texts and texts without words equal each other and
are like no other text.  Everything is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quiver.llm.text import let, lower_ascii, shingle_hashes, text_of, words_of

BINS, BITS = 256, 4
PER_WORD = 64 // BITS
VALUE = 64 - 8                                  # bits of a hash below its bin
LAST = (1 << VALUE) - 1
TRIES = 16                                      # bins tried before all full ones are ranked
LOW_BITS = 0x1111111111111111                   # the lowest bit of every stored bin


def _bin(value: Column) -> Column:
    return F.shiftright(value, VALUE)


def _is_full(value: Column) -> Column:
    return value.bitwiseAND(F.lit(LAST)) != LAST


def _least_by_bin(hashes: Column) -> Column:
    """The least hash of every bin, or the bin's largest value if it is empty."""
    marks = F.array(*[F.lit((b << VALUE) | LAST) for b in range(-BINS // 2, BINS // 2)])
    return let(F.sort_array(F.concat(hashes, marks)), lambda values: F.filter(
        values, lambda v, i: (i == 0) | (_bin(v) != _bin(F.get(values, i - 1)))))


def _filled(bins: Column) -> Column:
    """``bins`` with a full one's value in place of each empty one."""
    def borrow(full: Column, i: Column) -> Column:
        tries = [F.get(bins, F.pmod(F.xxhash64(i, F.lit(n)), F.lit(BINS)).cast("int")) for n in range(TRIES)]
        ranked = F.array_min(F.transform(full, lambda v: F.struct(
            F.xxhash64(i, _bin(v)).alias("rank"), v.alias("value"))))
        return F.coalesce(*[let(t, lambda v: F.when(_is_full(v), v)) for t in tries], ranked["value"])

    return let(F.filter(bins, _is_full), lambda full: F.transform(
        bins, lambda v, i: F.when(_is_full(v), v).otherwise(borrow(full, i))))


def _packed(bins: Column) -> Column:
    """Low-order bits of each bin, the first bin highest in its word."""
    bits = F.transform(bins, lambda v, i: F.xxhash64(v, i).bitwiseAND(F.lit((1 << BITS) - 1)))
    return let(bits, lambda b: F.transform(
        F.sequence(F.lit(1), F.lit(BINS), F.lit(PER_WORD)),
        lambda start: F.aggregate(F.slice(b, start, F.lit(PER_WORD)), F.lit(0).cast("long"),
                                  lambda word, v: F.shiftleft(word, BITS).bitwiseOR(v))))


def fingerprint(text: Column, width: int = 5) -> Column:
    """The fingerprint of a text's runs of ``width`` words, as 64-bit words."""
    runs = let(words_of(lower_ascii(text_of(text))), lambda words: shingle_hashes(words, width))
    runs = let(runs, lambda r: F.when(F.size(r) == 0, F.array(F.xxhash64(F.lit("")))).otherwise(r))
    return let(_least_by_bin(runs), lambda bins: let(_filled(bins), _packed))


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard similarity of two texts from their fingerprints, 0 to 1."""
    def apart(a: Column, b: Column) -> Column:
        return let(a.bitwiseXOR(b), lambda x: F.bit_count(
            x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseOR(F.shiftrightunsigned(x, 2))
            .bitwiseOR(F.shiftrightunsigned(x, 3)).bitwiseAND(F.lit(LOW_BITS))))

    differing = F.aggregate(F.zip_with(left, right, apart), F.lit(0), lambda n, d: n + d)
    chance = 1 / (1 << BITS)
    return F.greatest(F.lit(0.0), 1 - differing / F.lit(BINS * (1 - chance)))


def as_text(words: Column) -> Column:
    """A fingerprint in hexadecimal, one digit per bin."""
    return F.array_join(F.transform(words, lambda w: F.lpad(F.lower(F.hex(w)), BINS // 16, "0")), "")
