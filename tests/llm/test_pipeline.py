"""Stages of the corpus pipeline on odd tables, made up for the test."""

import corpus_pipeline as P


def test_clashing_names_and_repeated_keys(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(None, long, "s", 1, "a", "p"), (2, long + " end", "s", 2, "b", "p"), (2, "x y", None, 3, "c", "p"),
            (2, "x  y", None, 4, "d", "p"), (5, None, "s", 5, "e", "p"), (6, " ", "s", 6, "f", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row long, copies string, doc string")
    single = P.drop_copies(spark, docs, "")
    assert single.columns == docs.columns
    assert sorted(r.copies for r in single.collect()) == ["a", "b", "d", "f"]
    assert sorted(r.copies for r in P.drop_near_copies(spark, docs, "").collect() if r.row < 3) in (["a"], ["b"])
    mixed = P.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in rows}


def test_rows_keep_their_number(spark, tmp_path):
    spark.range(5000).selectExpr("id AS doc_id", "CAST(id AS string) AS text", "'s' AS source") \
        .repartition(7).write.parquet(str(tmp_path / "docs"))
    rows = P.numbered(spark.read.parquet(str(tmp_path / "docs")))
    first, again = rows.select("row", "text"), rows.repartition(3).select("row", "text")
    assert rows.select("row").distinct().count() == 5000
    assert first.exceptAll(again).count() == 0


def test_empty_table_passes_all_stages(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in P.STAGES:
        docs = stage(spark, docs, "")
        assert docs.collect() == []
