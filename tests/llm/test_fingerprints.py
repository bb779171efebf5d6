"""Fingerprints of made-up texts: equality, accuracy of the estimate, and odd texts."""

import random
import re

from pyspark.sql import functions as F

from quiver.llm import fingerprints as P

SCHEMA = "id long, left string, right string"


def jaccard(a, b, width=5):
    def runs(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))}
    return len(runs(a) & runs(b)) / len(runs(a) | runs(b))


def compared(spark, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], SCHEMA)
    prints = df.select("id", P.fingerprint(F.col("left")).alias("a"), P.fingerprint(F.col("right")).alias("b"))
    return [(r.a, r.b, r.near) for r in prints.select(
        P.as_text(F.col("a")).alias("a"), P.as_text(F.col("b")).alias("b"),
        P.likeness(F.col("a"), F.col("b")).alias("near"), "id").orderBy("id").collect()]


def test_estimate_follows_overlap(spark):
    """Short and long texts, so that bins are mostly empty, half full and full."""
    r = random.Random(1)
    pairs = []
    for n in (8, 30, 120, 400, 3000):
        for _ in range(30):
            words = [f"w{r.randrange(10 ** 6)}" for _ in range(n)]
            cut = r.randrange(n)
            pairs.append((" ".join(words), " ".join(words[:cut] + [f"x{r.randrange(10 ** 6)}" for _ in range(n - cut)])))
    errors = [near - jaccard(a, b) for (a, b), (_, _, near) in zip(pairs, compared(spark, pairs), strict=True)]
    assert abs(sum(errors) / len(errors)) < 0.02
    assert max(map(abs, errors)) < 0.2


def test_equal_and_unrelated_texts(spark):
    long = " ".join(f"w{i}" for i in range(50_000))
    same = [("a b c d e f", "A b\n C d e  f"), (None, ""), ("", " \t\n"), ("one", "One"), (long, long)]
    for a, b, near in compared(spark, same):
        assert a == b and near == 1.0 and re.fullmatch("[0-9a-f]{256}", a)
    apart = [(None, "one"), ("one", "two"), ("", long), ("a b c", "d e f")]
    for a, b, near in compared(spark, apart):
        assert a != b and near < 0.1


def test_repeated_runs_count_once(spark):
    text = " ".join(f"w{i}" for i in range(40))
    (_, _, near), = compared(spark, [(text, " ".join([text] * 50))])
    assert abs(near - jaccard(text, " ".join([text] * 50))) < 0.12
