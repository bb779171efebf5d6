"""Corpus operators against plain-Python versions, on rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quiver.llm import (exact_dedup, jaccard_join, mixing, packed_ids, pieces, quality_model,
                        quality_rules, substring_dedup, toxicity, warc)
from quiver.llm.suffix_sort import sort_suffixes
from quiver.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, count long, anchor string"


def sentence(random_, n):
    return " ".join(random_.choice("the of and to a in is on it was by".split())
                    + random_.choice(["", "x", "ing", "é", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Nulls, blanks, repeats, near copies, shared passages and one long text."""
    r = random.Random(5)
    base, passage = sentence(r, 120), sentence(r, 20)
    rows = [None, "", "  \n\t ", "one", "One", "two words", "a a a a a a a a", base, base, " " + base,
            base.replace("the", "The"), *(base + f" end{i}" for i in range(6)), sentence(r, 4000),
            "#* | <x> " * 30, "same line\n" * 40]
    rows += [f"{sentence(r, 40)} {passage} {sentence(r, 30)}" for _ in range(12)]
    for n in (12, 9):                           # short texts, with and without their last word
        words = [f"w{n}-{i}" for i in range(n)]
        rows += [" ".join(words), " ".join(words[:-1])]
    return dict(enumerate(rows, 1))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", None, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_counts(docs, texts):
    for row in quality_rules.apply_rules(docs).collect():
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(inside)
        assert row.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words))
        assert not (row.base_failed and row.kept)


def test_exact_duplicates(docs, texts):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append(i)
    rows = exact_dedup.exact_duplicates(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        plain = re.sub(r"[\x20\x09-\x0D]", "", texts[row.doc_id] or "")
        best = min(groups[plain], key=lambda i: (-len(texts[i] or ""), i))
        assert (row.keep_id, row.group_size, row.kept) == (best, len(groups[plain]), best == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(plain.encode()).hexdigest()


def copies_of(spark, texts):
    """(kept key, group size) that each row of ``texts`` gets, in order of keys."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(exact_dedup.exact_duplicates(docs).collect(), key=lambda r: r.doc_id)
    assert [r.text_sha256 for r in rows] == [
        hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", t or "").encode()).hexdigest() for t in texts]
    return [(r.keep_id, r.group_size) for r in rows]


@pytest.mark.parametrize("long", [exact_dedup.LONG, 100_000])
def test_long_texts_are_hashed_in_parts(spark, monkeypatch, long):
    monkeypatch.setattr(exact_dedup, "LONG", long)
    text = "".join(random.Random(2).choices("abcdefgh é", k=300_000)) * (long // 150_000 + 1)
    other = text[:-1] + "x"
    assert copies_of(spark, [text, other, " " + text, "a", None, other]) == [
        (2, 2), (1, 2), (2, 2), (3, 1), (4, 1), (1, 2)]
    docs = spark.createDataFrame([(1, text), (1, text), (None, other)], "doc_id long, text string")
    parts = sorted((r.doc_id or 0, r.fingerprint) for r in exact_dedup.fingerprints(docs).collect())
    whole = []
    for body in (other, text, text):
        total = (0, 0)
        for chunk in exact_dedup.chunks_of(body):
            total = exact_dedup.combine(total, exact_dedup.chunk_hash(chunk), len(chunk))
        whole.append(exact_dedup.packed(total))
    assert parts == list(zip((0, 1, 1), whole, strict=True))


def test_texts_that_share_a_fingerprint_are_told_apart(spark):
    # Two byte strings with one polynomial hash cannot be written down easily, so
    # the fingerprints of all texts are set equal instead.
    texts = ["ab", "ba", "a b", "bb"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = exact_dedup.fingerprints(docs).withColumn("fingerprint", F.lit(7).cast("long"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(exact_dedup, "fingerprints", lambda _: prints)
        assert copies_of(spark, texts) == [(2, 2), (1, 1), (2, 2), (3, 1)]


def test_fingerprints_compose():
    left, right = os.urandom(1000), os.urandom(77)
    assert exact_dedup.combine(exact_dedup.chunk_hash(left), exact_dedup.chunk_hash(right), 77) == \
        exact_dedup.chunk_hash(left + right)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates(docs, texts, width, percent):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = jaccard_join.near_duplicates(docs, width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("crowd", [1, 3, 10_000])
def test_substring_dedup(docs, texts, crowd):
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        body = (text or "").encode()
        strings = [body[k:k + 50] for k in range(len(body) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        expected[i] = bytes(b for k, b in enumerate(body) if k not in gone)
    found = {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeats(docs, crowd=crowd).collect()}
    assert found == expected


def test_a_phrase_said_over_and_over_has_few_places(spark):
    # Made-up texts that repeat a phrase; every string of a text is filed once.
    said = [b"first words here and then " + b"ha ha, " * n + b"the end of text %d" % n for n in (40, 90, 400)]
    for body in said:
        names, first, last = substring_dedup.anchors(body)
        assert len(names) < len(body) / 30
        assert [*first[1:], len(body) - 49] == [*(last + 1)] and first[0] == 0
    docs = spark.createDataFrame([(i, t.decode()) for i, t in enumerate(said)], "doc_id long, text string")
    seen, expected = set(), {}
    for i, body in enumerate(said):
        strings = [body[k:k + 50] for k in range(len(body) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        expected[i] = bytes(b for k, b in enumerate(body) if k not in gone)
    for crowd in (substring_dedup.CROWD, 1):
        found = substring_dedup.remove_repeats(docs, crowd=crowd).collect()
        assert {r.doc_id: bytes(r.kept) for r in found} == expected


def test_suffix_sort_orders_long_common_prefixes():
    text = b"abcabcab" * 40 + b"abd" * 30
    starts = np.arange(0, 300)
    order, group = sort_suffixes(text + bytes(70), starts, 50)
    strings = [(text + bytes(70))[starts[i]:starts[i] + 50] for i in order]
    assert strings == sorted(strings)
    assert group[-1] == len(set(strings)) - 1


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix(docs).toPandas()
    assert sorted(rows.doc_id) == sorted(texts)
    assert rows.copies.between(0, 2).all()
    sources = rows.assign(taken=rows.copies * rows["size"]).groupby("source", dropna=False).agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"})
    assert (sources["size"] == sources.source_size).all()
    assert sources.target.sum() == pytest.approx(1.5 * rows["size"].sum())
    assert (sources.target <= 2 * sources.source_size + 1e-6).all()


def test_piece_codec_matches_library(texts):
    codec = pieces.PieceCodec(pieces.model_path())
    r = random.Random(2)
    odd = ["a  b", "\n\n x", "▁", "中文 字", "👩‍👩‍👧", "\x00", "1234567", "-" * 40, " " * 30]
    odd += ["".join(r.choice(codec.pieces[300:]).replace("▁", " ") for _ in range(5)) for _ in range(3000)]
    for text in [*filter(None, texts.values()), *odd]:
        ids = codec.encode(text)
        assert ids == codec.model.encode(text)
        assert codec.decode(ids) == codec.model.decode(ids)


def test_packed_ids_round_trip(spark, docs, texts):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packed_ids.VOCABULARY)
    tokenizer, start = packed_ids.Tokenizer.from_file(vocabulary), 0
    shards = packed_ids.write_ids(docs, work_dir(spark, "ids"), vocabulary)
    found = {r.doc_id: r for r in packed_ids.read_ids(shards).collect()}
    for i, text in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (
            start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 16, 17])
def test_bit_packing(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = packed_ids.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (packed_ids.unpack(packed, bits, 1001) == ids).all()


def test_archives_reject_quoted_records(spark):
    quoted = "x" * 150 + "WARC/1.1\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    pages = [(i, None if i % 7 == 0 else f"http://a/{i} b", None if i % 11 == 0 else quoted * (i % 5))
             for i in range(1, 80)]
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"),
                                   work_dir(spark, "warc"))
    found, first = {r.page_id: r for r in warc.read_archives(archives, range_bytes=700).collect()}, {}
    for i, _, html in pages:
        body = (html or "").encode()
        original = first.setdefault(body, i) if len(body) >= 100 else i
        assert found[i].payload_bytes == len(body)
        assert found[i].payload_digest == hashlib.sha256(body).hexdigest()
        assert found[i].refers_to == (original if original != i else None)


def test_archives_of_pages_with_odd_keys(spark):
    """Made-up pages: without a key, with one key for two payloads, and none at all."""
    a, b = "a" * 200, "b" * 200
    pages = [(None, a), (None, None), (1, a), (2, a), (2, b), (3, b), (3, b), (1, a)]
    rows = spark.createDataFrame([(i, None, html) for i, html in pages], "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(rows, work_dir(spark, "warc"))).collect()
    first = {a: 1, b: 2}
    want = [(i, hashlib.sha256((html or "").encode()).hexdigest(),
             None if i is None or first[html] == i else first[html]) for i, html in pages]
    assert sorted(map(str, want)) == sorted(str((r.page_id, r.payload_digest, r.refers_to)) for r in found)
    none = warc.write_archives(rows.limit(0), work_dir(spark, "warc"))
    assert warc.read_archives(none).collect() == []


def test_packed_ids_of_odd_keys_over_several_blocks(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packed_ids.VOCABULARY)
    tokenizer = packed_ids.Tokenizer.from_file(vocabulary)
    docs = [(None, "no key"), (None, None), (4, "one"), (4, "two words"), (0, "zero"), (9, "many words " * 40_000)]
    rows = spark.createDataFrame(docs, "doc_id long, text string")
    found = packed_ids.read_ids(packed_ids.write_ids(rows, work_dir(spark, "ids"), vocabulary)).orderBy("start").collect()
    ids = [np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for _, text in docs]
    assert len(ids[-1]) > packed_ids.BLOCK
    assert sorted((str(i), len(x), zlib.crc32(x.tobytes())) for (i, _), x in zip(docs, ids, strict=True)) == sorted(
        (str(r.doc_id), r.n_tokens, r.ids_crc32) for r in found)
    assert [r.doc_id for r in found] == [None, None, 0, 4, 4, 9]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1].tolist()]
    none = packed_ids.write_ids(rows.limit(0), work_dir(spark, "ids"), vocabulary)
    assert packed_ids.read_ids(none).collect() == []


def test_swap_penalty_lowers_weight_of_group_terms():
    terms = [t for group in toxicity.IDENTITY_TERMS for t in group]
    words, r = ["rude", *terms], np.random.default_rng(3)
    rows = np.zeros((400, len(words)))
    labels = (np.arange(400) % 2).astype(float)
    rows[:, 0] = labels * (r.random(400) < 0.7)
    rows[:, 1] = r.random(400) < 0.1 + 0.5 * labels          # named more often in toxic texts
    free, _ = toxicity.fit_weights(rows, labels, words, swap_penalty=0)
    fair, _ = toxicity.fit_weights(rows, labels, words, swap_penalty=10)
    assert abs(fair[1] - fair[2]) < 0.2 * abs(free[1] - free[2])
    assert fair[0] > 1


def test_toxicity_fit_counts_every_labelled_text(spark):
    labelled = spark.range(120_000).selectExpr(
        "IF(id % 10 < 3, 'horrid day', 'fine day') AS text",
        "CAST(IF(id % 10 < 3, id % 7 < 5, id % 7 < 1) AS int) AS label")
    score = toxicity.toxicity_score(F.col("text"), *toxicity.fit(labelled))
    scored = labelled.groupBy("text").agg(F.avg(score).alias("score"), F.avg("label").alias("share"))
    for row in scored.collect():
        assert row.score == pytest.approx(row.share, abs=1e-3)


def test_words_meet_their_labels_as_one_string(spark):
    texts = [(1, "A b, a B c."), (2, None), (3, ""), (4, " ..é1\n\té1 x "), (4, "again"), (None, "no key"),
             (5, "no label")]
    labels = [(1, 1), (2, 0), (3, None), (4, 0), (4, 1), (None, 1), (9, 1)]
    found = toxicity.labelled_words(spark.createDataFrame(texts, "doc_id long, text string"),
                                    spark.createDataFrame(labels, "doc_id long, label int"))
    odd = ["", "é1", "x"]
    assert sorted(map(str, found.collect())) == sorted(f"Row(label={label}, words={words})" for label, words in [
        (1, ["a", "b", "c", ""]), (0, [""]), (None, [""]), (0, odd), (1, odd), (0, ["again"]), (1, ["again"])])
    joined = found._jdf.queryExecution().sparkPlan().children().apply(0)
    assert joined.nodeName() == "SortMergeJoin"
    assert "array" not in joined.schema().simpleString()


def test_factorisation_machine_sums_all_pairs():
    model = quality_model.FactorisationMachine(6, rank=3)
    x = np.random.default_rng(4).random((1, 6))
    _, weights, vectors = model.values
    pairs = sum(x[0, i] * x[0, j] * vectors[i] @ vectors[j] for i in range(6) for j in range(i))
    assert model.raw(x)[0] == pytest.approx(x[0] @ weights + pairs)


def test_classifiers_learn_and_take_odd_rows(spark, docs, texts):
    r = random.Random(9)
    rows = [(i % 2, sentence(r, 60) + (" horrid" if i % 2 else "")) for i in range(200)]
    labelled = spark.createDataFrame([*rows, (None, "x"), (1, None)], "label int, text string")
    weights, intercept = toxicity.fit(labelled)
    assert max(weights, key=weights.get) == "horrid"
    scores = docs.select(toxicity.toxicity_score(F.col("text"), weights, intercept).alias("s")).collect()
    assert all(0 <= row.s <= 1 for row in scores)
    scored = quality_model.quality_score(docs, quality_model.fit(labelled)).collect()
    assert sorted(row.doc_id for row in scored) == sorted(texts)
    assert toxicity.fit(labelled.limit(0))[0] == {}


def test_quality_sample_draws_copies_one_by_one(spark):
    texts = spark.range(1000).selectExpr("id AS doc_id", "concat('text ', id) AS text", "1 AS label")
    first = texts.orderBy(F.xxhash64("text")).first().text
    copies = spark.range(1000, 2000).select(F.col("id").alias("doc_id"), F.lit(first).alias("text"),
                                            F.lit(0).alias("label"))
    others = texts.where(F.col("text") != first)
    model = quality_model.fit(others.union(copies), train_rows=200)
    assert model.values[1].any()                # all weights are zero when only one label is drawn


def test_stages_keep_documents_without_a_key(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(None, "a  b"), (1, "a b"), (None, "c"), (2, "d"), (2, "e"), (3, "e"), (None, long),
            (None, long + " end")]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    single = corpus_pipeline.drop_copies(spark, docs, "")
    assert sorted(r.text for r in single.collect()) == ["a  b", "c", "d", "e", long, long + " end"]
    apart = corpus_pipeline.drop_near_copies(spark, single, "")
    texts = sorted(r.text for r in apart.collect())
    assert texts[:4] == ["a  b", "c", "d", "e"] and len(texts) == 5
    mixed = corpus_pipeline.mix_sources(spark, apart, "")
    assert mixed.columns == docs.columns
    assert mixed.where("doc_id IS NULL").count() > 0


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (quality_rules.apply_rules(none), exact_dedup.exact_duplicates(none),
                   jaccard_join.near_duplicates(none), substring_dedup.remove_repeats(none),
                   mixing.mix(none), corpus_pipeline.numbered(none)):
        assert result.count() == 0


def test_rows_with_one_key_lose_only_their_own_bytes(spark):
    r = random.Random(8)
    shared, first, second = (bytes(r.choices(range(97, 123), k=200)).decode() for _ in range(3))
    docs = spark.createDataFrame([(1, shared), (2, first + shared), (2, shared[:120] + second), (2, second)],
                                 "doc_id long, text string")
    for crowd in (substring_dedup.CROWD, 0):
        kept = sorted(bytes(r.kept).decode() for r in substring_dedup.remove_repeats(docs, crowd=crowd).collect())
        assert kept == sorted([shared, first, second, second])


def test_anchors_are_never_parted():
    anchors = np.sort(np.random.default_rng(1).integers(-20, 20, 500))
    batches = [pa.record_batch({"anchor": anchors[i:i + 7]}) for i in range(0, 500, 7)]
    parts = [t.column(0).to_pylist() for t in substring_dedup.whole_anchors(batches, size=300)]
    assert sum(parts, []) == anchors.tolist() and len(parts) > 5
    assert all(a[-1] < b[0] for a, b in zip(parts, parts[1:]))
