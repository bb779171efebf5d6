"""The Merkle manifest against a tree built in plain Python, on rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from quiver.llm import manifest as M

SCHEMA = "doc_id long, lang string, text string, tree string, root string, place long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def build(nodes, proofs):
    """Root of ``nodes``; ``proofs[i]`` gains (before, after) for the leaves below."""
    groups = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, members = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start:start + 8]
            for i in range(len(run)):
                for leaf in groups[start + i]:
                    proofs[leaf].append(("".join(run[:i]), "".join(run[i + 1:])))
            above.append(sha("".join(run)))
            members.append([leaf for g in groups[start:start + 8] for leaf in g])
        nodes, groups = above, members
    return nodes[0]


def expected(rows):
    """{leaf: (subroot, root, proof)}; equal leaves may stand in any order."""
    trees = {}
    for row in rows:
        trees.setdefault(row[1], []).append(row)
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    inner, subroots = {}, []
    for name in names:
        ordered = sorted(trees[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r)))
        leaves = [leaf_of(r) for r in ordered]
        proofs = [[] for _ in leaves]
        subroots.append(build(leaves, proofs))
        inner[name] = leaves, proofs
    tops = [[] for _ in names]
    root = build(subroots, tops)
    return sorted((leaf, sub, root, tuple(proof + top)) for name, sub, top in zip(names, subroots, tops)
                  for leaf, proof in zip(*inner[name]))


def listed(df):
    return sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in df.collect())


def rows_for(widths):
    """Rows of several groups; clashing column names carry text that must not matter."""
    ids = iter(range(10 ** 6))
    return [(next(ids) * 7 % 9973, lang, f"text {i} é" if i % 5 else None, "t", "r", i)
            for lang, width in widths.items() for i in range(width)]


@pytest.mark.parametrize("widths", [
    {"en": 1}, {"en": 9}, {None: 1, "": 2, "é": 65, "z": 8},
    {"a": 513, "b": 512, **{f"l{i}": 1 for i in range(9)}}])
def test_manifest_matches_plain_tree(spark, widths):
    rows = rows_for(widths)
    df = spark.createDataFrame(rows, SCHEMA)
    got = M.manifest(df, M.record_digest(F.col("doc_id"), F.col("lang"), F.col("text")))
    assert listed(got) == expected(rows)


def test_upper_rounds_of_an_uneven_tree(spark):
    """Many more blocks than one round can join, with a last subtree of one."""
    nodes = [sha(str(i)) for i in range(8 * 64 + 1)]
    proofs = [[] for _ in nodes]
    root = build(nodes, proofs)
    df = spark.createDataFrame([("t", i, len(nodes), n) for i, n in enumerate(nodes)] + [("u", 0, 1, "x")],
                               "tree string, place long, width long, root string")
    got = {(r.tree, r.place): (r.root, [tuple(p) for p in r.proof]) for r in M.climb(df).collect()}
    assert got.pop(("u", 0)) == ("x", [])
    assert got == {("t", i): (root, p) for i, p in enumerate(proofs)}


def test_odd_rows_and_tampering(spark):
    rows = [(None, "en", "a", "", "", 0), (5, None, None, "", "", 0), (5, None, None, "", "", 0),
            (5, "en", "B", "", "", 0), (None, None, "", "", "", 0), (5, "en", "b", "", "", 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    fields = F.col("doc_id"), F.col("lang")
    made = M.manifest(df, M.record_digest(*fields, F.col("text")),
                      found=M.record_digest(*fields, F.lower("text")), text=F.col("text")).cache()
    assert listed(made) == expected(rows)
    for r in made.select("text", "root", M.fold(F.col("leaf"), F.col("proof")).alias("same"),
                         M.fold(F.col("found"), F.col("proof")).alias("folded")).collect():
        assert r.same == r.root
        assert (r.folded == r.root) == (r.text != "B")


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert M.manifest(df, M.record_digest(F.col("text"))).collect() == []
