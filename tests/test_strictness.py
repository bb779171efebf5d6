"""Cases where nearly equal values must stay apart; all rows are made up."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from quiver.functions.json_fields import is_number_by_index, is_object_text, parse
from quiver.operators.profile import describe_columns
from quiver.operators.ranking import global_rank
from quiver.operators.skew import row_digest
from quiver.sinks.loader import versioned


def test_text_after_a_json_object_is_rejected(spark):
    good = ['{"a": 1}', ' {"a": [1, 2]} ', "{}"]
    bad = ['{"a": 1} xyz', '{"a": 1} {"b": 2}', '{"a": 1},{"b": 2}', "{}]", "{", "", " ", "[1]", "1"]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(
        "t", is_object_text("t").alias("ok")).collect()
    assert {r.t for r in rows if r.ok} == set(good)


def test_rows_a_microsecond_apart_differ(spark):
    at = datetime(2026, 3, 1, 12)
    rows = spark.createDataFrame([(1, at), (1, at + timedelta(microseconds=1)), (1, at)],
                                 "pk long, written_at timestamp")
    assert rows.select(row_digest(rows)).distinct().count() == 2


def test_neighbouring_versions_have_their_own_rank(spark):
    first = 460_000_000_000_000_000
    rows = spark.createDataFrame([(0.5, first + i) for i in (0, 1, 2, 2)], "score double, version long")
    ranked = global_rank(rows, [F.col("score").desc(), F.col("version")], ["score", "version"])
    assert sorted(r["rank"] for r in ranked.collect()) == [1, 2, 3, 3]


def test_objects_with_all_indices_are_checked(spark):
    terms = "{" + ", ".join(f'"{i}": {i}.5' for i in range(30_000)) + "}"
    texts = [(terms, True), ('{"1": 2}', True), ("{}", True), ('{"a": 1}', False), ('{"1": "x"}', False)]
    rows = spark.createDataFrame(texts, "t string, ok boolean")
    assert rows.where(is_number_by_index(parse("t")) != F.col("ok")).count() == 0


def test_lines_of_very_long_files_keep_their_own_versions(spark):
    lines = spark.createDataFrame([("a", 1), ("a", (1 << 24) + 1), ("b", 1), ("b", 2)],
                                  "file_name string, line_no long")
    rows = versioned(lines, base=100).orderBy("file_name", "line_no").collect()
    versions = [r.timestamp for r in rows]
    assert versions == sorted(set(versions)) and versions[0] > 100


def test_statistics_tell_neighbouring_keys_apart(spark):
    ends = [(-(1 << 63), 0.5), ((1 << 63) - 1, None)]
    for first in (0, 460_000_000_000_000_001):
        rows = spark.createDataFrame([(first + i, float(i)) for i in range(5)], "pk long, score double")
        pk, score = (r.asDict() for r in describe_columns(rows).collect())
        assert pk["stddev"] == score["stddev"] == 2.5 ** 0.5
        assert pk["mean"] == float(first + 2) and score["mean"] == 2.0
    wide = describe_columns(spark.createDataFrame(ends, "pk long, score double")).collect()
    assert wide[0].stddev == pytest.approx(2 ** 63.5) and wide[0]["count"] == 2
    assert wide[1].stddev is None and wide[1].mean == 0.5
