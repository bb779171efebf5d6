import json
import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from table_folders import data_dir
from ingest_reference import check
from quiver.operators import audit
from quiver.plans import ingest_jobs as ij
from quiver.plans.common import current_rows, tables
from quiver.sinks import csv_blocks
from quiver.sinks.export import CSV_OPTIONS, read_csv_text, write_csv


def _f(x):
    """A float32 value exactly; text must parse back to the stored float."""
    if x is None:
        return None
    x = float(np.float32(float(x)))
    return "nan" if math.isnan(x) else x


def _expected(r):
    return (str(r.pk), str(r.timestamp), str(r.segment_id), r.title, r.category,
            None if r.embedding is None else tuple(_f(x) for x in r.embedding),
            None if r.bin_code is None else bytes(r.bin_code).hex(),
            None if r.terms is None else tuple(sorted((k, _f(v)) for k, v in r.terms.items())),
            None if r.tags is None else tuple(r.tags),
            None if r.ref_ids is None else tuple(r.ref_ids), r.meta)


def _read_back(g):
    emb = None if g.embedding is None else tuple(_f(x) for x in json.loads(g.embedding))
    terms = None if g.terms is None else tuple(sorted((int(k), _f(v)) for k, v in json.loads(g.terms).items()))
    return (g.pk, g.timestamp, g.segment_id, g.title, g.category, emb, g.bin_code, terms,
            None if g.tags is None else tuple(json.loads(g.tags)),
            None if g.ref_ids is None else tuple(json.loads(g.ref_ids)), g.meta)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicates_csv_reads_back(spark, scale, tmp_path):
    import os
    from collections import Counter
    folder = data_dir(scale)
    out = str(tmp_path / "dups")
    got = ij.export_duplicates_csv(spark, folder, out=out).collect()
    assert ij.export_duplicates_csv(spark, folder, out=out).count() == len(got)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    want = audit.duplicate_key_rows(tables(spark, folder).insert_log).collect()
    assert Counter(map(_read_back, got)) == Counter(map(_expected, want))


def test_awkward_text_round_trips(spark, tmp_path):
    # Made-up values with separators, quotes, line breaks and padding.
    rows = [(1, 'a,b', ' "q" ', "line1\nline2", None), (2, "", "\ttab", "x\r\ny", "é,ü")]
    df = spark.createDataFrame(rows, "pk bigint, a string, b string, c string, d string")
    out = str(tmp_path / "awk")
    write_csv(df, out)
    back = {r.pk: r for r in read_csv_text(spark, out, df.columns).collect()}
    for r in rows:
        b = back[str(r[0])]
        assert (b.a, b.b, b.c, b.d) == r[1:]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_merge(spark, scale, tmp_path):
    folder = data_dir(scale)
    merged = {r.pk: r for r in ij.upsert_merge_snapshot(spark, folder, out=str(tmp_path / "m")).collect()}
    lines = pq.read_table(f"{folder}/ingest_lines.parquet").to_pylist()
    winners = {}
    for ln in lines:
        reason, row = check(ln["value"])
        if reason is None:
            key = (ln["file_name"], ln["line_no"])
            if row["pk"] not in winners or key > winners[row["pk"]][0]:
                winners[row["pk"]] = (key, row)
    live = {r.pk for r in current_rows(tables(spark, folder)).select("pk").collect()}
    assert set(merged) == live | set(winners)
    for pk, (_, row) in winners.items():
        assert merged[pk].origin == "ingest" and merged[pk].title == row["title"]
    for pk in live - set(winners):
        assert merged[pk].origin == "existing"


def test_one_csv_file_is_filled_and_read_by_many_tasks(spark, tmp_path, monkeypatch):
    # Made-up texts full of quotes and line breaks, some longer than a block.
    texts = ['a "b"\n"', '\n"1","2"\n', '""', "x\r\ny", "\r", "", None, "é\n" * 700, ',"\n,' * 500]
    rows = [(i, texts[i % len(texts)], texts[i // 9 % len(texts)]) for i in range(200)]
    df = spark.createDataFrame(rows, "pk bigint, a string, b string").repartition(7)
    monkeypatch.setattr(csv_blocks.write_one_file, "__defaults__", (4000,))
    monkeypatch.setattr(csv_blocks.read_records, "__defaults__", (3001,))
    out = tmp_path / "many"
    for _ in range(2):
        write_csv(df, str(out))
    assert len(list(out.glob("*.csv"))) == 1 and [p.name for p in tmp_path.iterdir()] == ["many"]
    back = read_csv_text(spark, str(out), df.columns)
    assert back.rdd.getNumPartitions() > 20
    assert sorted((int(r.pk), r.a, r.b) for r in back.collect()) == rows
    whole = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(str(out))
    assert whole.columns == df.columns and whole.count() == len(rows)
    write_csv(df.limit(0), str(out))
    assert read_csv_text(spark, str(out), df.columns).count() == 0


def test_blocks_of_a_joined_file_are_bounded():
    files = [("header", 3), ("empty", 0), ("long", 25), ("short", 4)]
    parts = csv_blocks.blocks(files, 10)
    assert [at for at, _ in parts] == [0, 10, 20, 30]
    assert [sum(n for _, _, n in pieces) for _, pieces in parts] == [10, 10, 10, 2]
    assert [p for _, pieces in parts for p in pieces] == [
        ("header", 0, 3), ("long", 0, 7), ("long", 7, 10), ("long", 17, 8), ("short", 0, 2), ("short", 2, 2)]
