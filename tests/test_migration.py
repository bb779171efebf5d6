"""Moving a collection, and checking and repairing its copy, against plain Python."""

import json
import math

import pytest
from pyspark.sql import functions as F

from plain_tables import DIM, cosine, current, newest, plain, rows_of
from quiver.operators.reconcile import reconcile
from quiver.operators.snapshot import live_snapshot
from quiver.plans import migration_jobs as M
from quiver.schema import CollectionSchema, FieldSpec
from quiver.session import work_dir
from quiver.sinks import collection as C
from quiver.sinks import keyed_copy, migration
from table_folders import data_dir

FIELDS = ("pk", *M.COPIED)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def listed(df, columns):
    return sorted((tuple(plain(r[c]) for c in columns) for r in df.select(*columns).collect()), key=repr)


def values(rows, columns):
    return sorted((tuple(plain(r[c]) for c in columns) for r in rows), key=repr)


def is_json(text):
    try:
        json.loads(text, parse_constant=lambda name: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return False
    return True


def breaches(row):
    """Limits of the migrated collection that a row breaks."""
    emb, tags = row["embedding"], row["tags"] or []
    return sorted(name for name, broken in {
        "title_null": row["title"] is None,
        "title_too_long": len((row["title"] or "").encode()) > 256,
        "category_too_long": len((row["category"] or "").encode()) > 32,
        "embedding_null": emb is None,
        "embedding_dim": emb is not None and len(emb) != DIM,
        "embedding_not_finite": emb is not None and len(emb) == DIM and any(
            x is None or not math.isfinite(x) for x in emb),
        "tags_capacity": len(tags) > 5,
        "tag_too_long": any(len(t.encode()) > 32 for t in tags if t is not None),
        "ref_ids_capacity": len(row["ref_ids"] or []) > 5,
        "meta_not_json": row["meta"] is not None and not is_json(row["meta"])}.items() if broken)


def test_migrated_and_rejected_rows_are_the_source(spark, folder):
    live, _ = current(folder)
    root = work_dir(spark, "migrated")
    got = M.migrate_collection(spark, folder, root)
    assert listed(got, FIELDS) == values([r for r in live.values() if not breaches(r)], FIELDS)
    rejected = {r.pk: r.violations for r in spark.read.parquet(migration.quarantine_path(root)).collect()}
    assert rejected == {pk: b for pk, r in live.items() if (b := breaches(r))}
    with pytest.raises(FileExistsError):
        M.migrate_collection(spark, folder, root)


def test_any_declared_schema_is_created_filled_and_checked(spark):
    """A collection with a text key and no field of the usual names."""
    schema = CollectionSchema("notes", (
        FieldSpec("slug", 1, "VarChar", is_primary=True, is_nullable=False, max_length=8),
        FieldSpec("points", 2, "FloatVector", dim=2),
        FieldSpec("words", 3, "Array", "VarChar", max_length=3, max_capacity=2),
        FieldSpec("extra", 4, "JSON")))
    rows = spark.createDataFrame([
        ("a", [1.0, 2.0], ["abc", None], '{"x": 1}'), ("ü" * 5, [1.0], ["abcd"], '{"x": 1} more'),
        ("b", None, None, None), (None, [1.0, float("nan")], ["a"] * 3, "{")],
        "slug string, points array<float>, words array<string>, extra string")
    root = work_dir(spark, "notes")
    C.create_collection(spark, root, schema)
    with pytest.raises(C.LimitViolation):
        C.append(spark, root, rows, version=1)
    assert sorted(r.violations for r in C.rejects(spark, root, rows).collect()) == [
        ["extra_not_json", "points_dim", "slug_too_long", "word_too_long"],
        ["extra_not_json", "points_not_finite", "slug_null", "words_capacity"]]
    C.append(spark, root, rows.where("slug IN ('a', 'b')"), version=1)
    C.append_deletes(spark, root, spark.createDataFrame(
        [("b", 2, None, None)], "slug string, timestamp long, partition_id long, written_at timestamp"))
    live = live_snapshot(C.read_inserts(spark, root), C.read_deletes(spark, root), pk="slug").rows.collect()
    assert [(r.slug, r.points, r.words) for r in live] == [("a", [1.0, 2.0], ["abc", None])]


def test_text_keys_keep_all_history(spark, folder):
    root = work_dir(spark, "rekeyed")
    got = M.rekey_collection(spark, folder, root)
    live, _ = current(folder)
    want = [{**r, "pk": f"chunk-{r['pk']}", "ref_ids": r["ref_ids"] and [
        None if k is None else f"chunk-{k}" for k in r["ref_ids"]]} for r in live.values()]
    assert listed(got, got.columns) == values(want, got.columns)
    assert C.read_inserts(spark, root).count() == len(rows_of(folder, "insert_log"))
    assert C.read_deletes(spark, root).count() == len(rows_of(folder, "delete_log"))


def test_repaired_copy_equals_the_source(spark, folder):
    live, conflicts = current(folder)
    copy = {}
    for row in rows_of(folder, "target_log"):
        copy.setdefault(row["pk"], []).append(row)
    want = {}
    for pk in {*live, *copy} - conflicts:
        held = values(copy.get(pk, []), FIELDS)
        if pk not in live:
            want[pk] = "delete"
        elif held != values([live[pk]], FIELDS):
            want[pk] = "upsert"

    root = work_dir(spark, "copy")
    keyed_copy.create(spark, root, spark.read.parquet(f"{folder}/target_log.parquet"), buckets=16)
    done = M.reconcile_migrated_copy(spark, folder, root)
    assert {r.pk: r.action for r in done.collect()} == want
    assert listed(done.where("action = 'upsert'"), FIELDS) == values(
        [live[pk] for pk, action in want.items() if action == "upsert"], FIELDS)
    assert done.where("action = 'delete'").where(F.coalesce("title", "category", "meta").isNotNull()).count() == 0

    kept = [r for pk in conflicts for r in copy.get(pk, [])]
    repaired = keyed_copy.read(spark, root)
    assert listed(repaired, FIELDS) == values([*live.values(), *kept], FIELDS)
    assert M.reconcile_migrated_copy(spark, folder, root).count() == 0


def test_only_buckets_with_changed_keys_are_rewritten(spark):
    columns = "pk long, timestamp long, partition_id long, segment_id long, title string"
    rows = spark.createDataFrame([(i, 5, 1, 1, f"t{i}") for i in range(200)] + [(7, 6, 1, 1, "t7")], columns)
    root = work_dir(spark, "buckets")
    keyed_copy.create(spark, root, rows, buckets=8)
    source = rows.where("timestamp = 5 AND pk != 9").withColumn("title", F.expr("if(pk = 3, null, title)"))
    done = reconcile(spark, root, source, source.select("pk").limit(0), ["title"]).collect()
    assert sorted(map(tuple, done)) == [(3, "upsert", None), (7, "upsert", "t7"), (9, "delete", None)]
    loads = spark.read.parquet(f"{root}/loads").groupBy("version").count().collect()
    assert {r.version: r["count"] for r in loads}[2] <= 3
    back = keyed_copy.read(spark, root)
    assert listed(back, ["pk", "title"]) == listed(source, ["pk", "title"])
    assert back.where("timestamp = 7").count() == 2


def hits(rows, probe):
    """Keys that a dense KNN request finds among ``rows``."""
    scored, query = [], probe["dense"]
    for pk, row in rows.items():
        v, similar = row["embedding"], cosine(row["embedding"], query)
        if probe["category"] not in (None, row["category"]) or (similar is None and (not v or any(v))):
            continue
        if probe["metric"] == "COSINE" and (similar is None or similar < 0):
            continue
        if v is None or len(v) != DIM or any(x is None or not math.isfinite(x) for x in v):
            continue
        inner = sum(x * y for x, y in zip(v, query, strict=True))
        score = {"COSINE": similar, "IP": inner,
                 "L2": -math.sqrt(sum((x - y) ** 2 for x, y in zip(v, query, strict=True)))}[probe["metric"]]
        if probe["metric"] == "IP" and score < 0 or score < -100:
            continue
        scored.append((-score, pk))
    return {pk for _, pk in sorted(scored)[:probe["k"]]}


def test_searches_on_both_sides(spark, folder):
    live, _ = current(folder)
    copy, _ = newest(rows_of(folder, "target_log"))
    got = {r.probe_id: r for r in M.migration_search_check(spark, folder).collect()}
    probes = [p for p in rows_of(folder, "probes")
              if p["search_type"] == "KNN" and p["metric"] in ("COSINE", "IP", "L2")]
    assert set(got) == {p["probe_id"] for p in probes}
    for p in probes:
        a, b, r = hits(live, p), hits(copy, p), got[p["probe_id"]]
        assert (r.n_source, r.n_copy, r.n_common) == (len(a), len(b), len(a & b))
        assert (r.lost, r.gained) == (sorted(a - b), sorted(b - a))
        assert r.overlap == (len(a & b) / len(a) if a else None)
