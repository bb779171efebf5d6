"""Typed reads of JSON lines against Python's own parser."""

import base64
import binascii
import json
import math

import numpy as np
import pytest

from plain_tables import plain, rows_of
from quiver.plans.ingest_jobs import read_json_typed
from quiver.schema import load_schema
from quiver.sources.json_lines import typed_lines
from table_folders import data_dir

KINDS = {"pk": "bigint", "title": "text", "category": "text", "score": "double", "embedding": ["float"],
         "bin_code": "binary", "terms": "terms", "tags": ["text"], "ref_ids": ["bigint"], "meta": "text"}
MISFIT = object()


def number(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def real(x):
    return math.copysign(math.inf, x) if isinstance(x, int) and abs(x) > 1 << 1024 else float(x)


def fit(kind, x):
    """``x`` as ``kind``; JSON text stays parsed, since its spacing is open."""
    if x is None:
        return None
    if kind == "text":
        return x if isinstance(x, str) else ("json", x)
    if kind == "bigint":
        return x if type(x) is int and -1 << 63 <= x < 1 << 63 else MISFIT
    if kind == "double":
        return real(x) if number(x) else MISFIT
    if kind == "float":
        with np.errstate(over="ignore"):
            return float(np.float32(real(x))) if number(x) else MISFIT
    if kind == "binary":
        try:
            return base64.b64decode(x, validate=True) if isinstance(x, str) else MISFIT
        except binascii.Error:
            return MISFIT
    if kind == "terms":
        if not isinstance(x, dict) or not all(k.lstrip("-").isdigit() for k in x):
            return MISFIT
        values = {fit("bigint", int(k)): fit("float", v) for k, v in x.items()}
        return MISFIT if MISFIT in values or MISFIT in values.values() or len(values) < len(x) else values
    if not isinstance(x, list):
        return MISFIT
    values = [fit(kind[0], v) for v in x]
    return MISFIT if MISFIT in values else values


def expected(line):
    try:
        found = json.loads(line.strip(), parse_constant=lambda name: 1 / 0)
    except (ValueError, ZeroDivisionError):
        found = None
    found = found if isinstance(found, dict) else {}
    values = {name: fit(kind, found.get(name)) for name, kind in KINDS.items()}
    return {name: None if v is MISFIT else v for name, v in values.items()}


def same(got, want):
    if isinstance(want, tuple):
        return json.loads(got) == want[1]
    if isinstance(want, list) and isinstance(got, (list, tuple)):
        return len(got) == len(want) and all(map(same, got, want))
    return plain(got) == plain(want)


def check(rows, lines):
    assert len(rows) == len(lines)
    for row in rows:
        want = expected(lines[row.file_name, row.line_no])
        wrong = {n: (row[n], v) for n, v in want.items() if not same(row[n], v)}
        assert not wrong, (lines[row.file_name, row.line_no][:200], wrong)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_landed_lines(spark, scale):
    folder = data_dir(scale)
    lines = {(r["file_name"], r["line_no"]): r["value"] for r in rows_of(folder, "ingest_lines") if r["value"].strip()}
    got = {(r.file_name, r.line_no): r for r in read_json_typed(spark, folder).collect()}
    check(got.values(), lines)


def test_values_that_do_not_fit(spark, sf0001):
    """Lines made up for the test."""
    texts = [
        '{"pk": 9223372036854775807, "title": 5, "category": true, "score": 7}',
        '{"pk": 9223372036854775808, "title": {"a": [1, null]}, "category": "", "score": 1e999}',
        '{"pk": 5.0, "title": ["x"], "category": null, "score": "5"}',
        '{"pk": "5", "score": -0.1, "embedding": [1, null, 2.5, 3.5e39, -1e-60], "meta": "plain"}',
        '{"pk": true, "embedding": [1, "2"], "ref_ids": [1, null], "tags": ["a", null, 1, {"b": "\\u00e9"}, [], "1"]}',
        '{"embedding": [], "ref_ids": [], "tags": [], "terms": {}, "meta": {}, "bin_code": ""}',
        '{"embedding": [null], "ref_ids": [1.5], "tags": {}, "terms": {"1": 2, "-7": null, "30000": 1e50}}',
        '{"terms": {"1": 2, "x": 1}, "ref_ids": [9223372036854775808], "bin_code": "AAECAw=="}',
        '{"terms": {"1": 2, "01": 3}, "bin_code": "AAECAw="}', '{"terms": {"99999999999999999999": 1}, "bin_code": 5}',
        '{"terms": {"1": "2"}, "embedding": [true], "ref_ids": ["1"]}', '{"terms": [1], "embedding": {"1": 2}}',
        ' \t{"pk": 1}\r\n', '{"pk": 1} {"pk": 2}', '{"pk": 1', "[1]", "null", "5", '{"Pk": 1, "pk.x": 2}', "x"]
    df = spark.createDataFrame([("f", i, t) for i, t in enumerate([*texts, "", " \t\n"])],
                               "file_name string, line_no long, value string")
    schema = load_schema(spark.read.parquet(f"{sf0001}/field_specs.parquet"), "article_chunks")
    check(typed_lines(df, schema).collect(), {("f", i): t for i, t in enumerate(texts)})
