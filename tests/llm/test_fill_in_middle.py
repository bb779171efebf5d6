"""Documents cut for fill-in-middle training, against a plain-Python version.  All texts are made up."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from quiver.llm import fill_in_middle as M

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.S)
ODD = [None, "", "a", "é", "\n", "ab", "a-b", "x<P>y", "<S>", "[@`{z", "日本語 text 🎉🎉", "z" * 50_000,
       "é" * 9, "\x00\x7f\x80\xff", "ab" * 4 + " ", "<", "P>S>M>", "a<S b<", "0123456789" * 500]


def plain(text, key, seed=1):
    text = text or ""
    units = UNIT.findall(text)
    n, digest = len(units), hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    a, b, c = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 20:
        return n, "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return n, "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def made_up(count):
    r = random.Random(3)
    alphabet = "abzAZ @[`{0é日🎉<P>S\n"
    return ODD + ["".join(r.choices(alphabet, k=r.randrange(1, 60))) for _ in range(count)]


def test_cuts_match_plain_version(spark):
    texts = dict(enumerate(made_up(2000)))
    df = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, form string")
    rows = M.rearranged(df).withColumn("again", M.restored(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(texts)
    forms = set()
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain(texts[r.doc_id], r.doc_id)
        assert r.again == (texts[r.doc_id] or "")
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_every_unit_end_is_found():
    for text in filter(None, made_up(300)):
        data = text.encode()
        ends = M.unit_ends(data)
        total = M.np.cumsum(M.np.bitwise_count(ends), dtype=M.np.int64)
        places = [0]
        for unit in UNIT.findall(text):
            places.append(places[-1] + len(unit.encode()))
        assert int(total[-1]) == len(places) - 1
        assert [M.select(ends, total, k) for k in range(min(len(places), 300))] == places[:300]


def test_null_keys_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "some text"), (None, "some text"), (1, None)], "doc_id long, text string")
    rows = M.rearranged(df).collect()
    assert len(rows) == 3 and rows[0] == rows[1]
    assert M.rearranged(df.limit(0)).collect() == []
