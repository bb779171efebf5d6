import base64
import json

import pytest
from pyspark.sql import functions as F

from quiver.operators import search as S
from quiver.schema import load_schema
from quiver.sinks import collection as C
from quiver.sources import collection as scans
from quiver.sources.generate import generate_binary, generate_dense, generate_sparse
from quiver.sources.json_lines import read_json_typed


def test_dense_generator_plants_neighbours(spark):
    df = generate_dense(spark, n=400, dim=128, m=40, seed=7)
    q = df.where("id = 0").first().vector
    hits = S.search(df, q, metric="COSINE", search_type="RANGE", radius=0.5, k=None,
                    vector_col="vector", id_cols=("id",)).collect()
    assert {r.id for r in hits} == set(range(0, 41))
    again = generate_dense(spark, n=400, dim=128, m=40, seed=7, partitions=3)
    assert sorted(map(tuple, df.collect())) == sorted(map(tuple, again.collect()))


def test_binary_generator_plants_neighbours(spark):
    df = generate_binary(spark, n=200, n_bytes=16, m=20, seed=3)
    q = bytes(df.where("id = 0").first().vector)
    top = S.search(df, q, metric="HAMMING", k=21, vector_col="vector", id_cols=("id",)).collect()
    assert {r.id for r in top} == set(range(0, 21))
    assert all(r.hamming_distance <= 40 for r in top)


def test_sparse_generator_shapes(spark):
    df = generate_sparse(spark, n=60, size=1000, nnz=10, m=5, seed=1)
    rows = df.collect()
    assert all(len(r.vector) == 10 for r in rows)
    base = set(rows[0].vector)
    assert all(len(base & set(r.vector)) >= 5 for r in rows if 1 <= r.id <= 5)


def test_read_json_typed_and_append_round_trip(spark, sf0001, tmp_path):
    schema = load_schema(spark.read.parquet(f"{sf0001}/field_specs.parquet"), "article_chunks")
    # Made-up lines in the landed shape, with an unknown key that must be dropped.
    lines = [{"pk": 1, "title": "a, \"quoted\"", "embedding": [0.5] * 64, "bin_code": base64.b64encode(bytes(16)).decode(),
              "terms": {"3": 0.25}, "tags": ["x"], "ref_ids": [2], "meta": {"lang": "en"}, "extra": 1},
             {"pk": 2, "title": "b", "embedding": [1e-3] * 64}]
    src = tmp_path / "in.jsonl"
    src.write_text("\n".join(json.dumps(x) for x in lines))
    df = read_json_typed(spark, str(src), schema)
    assert "extra" not in df.columns
    r = df.where("pk = 1").first()
    assert r.terms == {3: 0.25} and bytes(r.bin_code) == bytes(16) and json.loads(r.meta) == {"lang": "en"}
    root = str(tmp_path / "coll")
    C.create_collection(spark, root, schema)
    with pytest.raises(FileExistsError):
        C.create_collection(spark, root, schema)
    C.append(spark, root, df, version=100, partition_id=1, segment_id=9)
    back = C.read_inserts(spark, root)
    assert back.count() == 2 and back.schema["partition_id"].dataType.simpleString() == "bigint"
    seg = scans.scan_segment_path(spark, f"{root}/inserts/partition_id=1/segment_id=9", f"{root}/inserts",
                                  C.stored_schema(spark, root))
    assert seg.count() == 2
    doubles = df.select("pk", F.lit("t").alias("title"),
                        F.transform("embedding", lambda x: x.cast("double") * 1e39).alias("embedding"))
    with pytest.raises(Exception):
        C.append(spark, root, doubles, version=101, check_limits=False)
    too_long = df.withColumn("title", F.lit("x" * 300))
    with pytest.raises(C.LimitViolation):
        C.append(spark, root, too_long, version=102)
    assert [r.violations for r in C.rejects(spark, root, too_long).collect()] == [["title_too_long"]] * 2
    assert C.read_inserts(spark, root).count() == 2
