"""Merkle manifest of a table: a root that names its content, and a proof per row.

Rows are the leaves of one tree per group; the groups' roots, in order of their
names, are the leaves of a last tree.  A node is the SHA-256 of up to ``FANOUT``
consecutive nodes of the level below, written as hexadecimal text.

Blocks of ``BLOCK`` aligned leaves are hashed by one task each.  Above them the
blocks work as a butterfly network: in every round, blocks at the same seat of
up to ``FANOUT`` neighbouring subtrees swap the roots of these subtrees, and each
hashes the parent for itself.  When the last round ends, every block holds the
root and all siblings on the way to it, so no pass leads back down.  A round
moves one digest per block, never leaves.

Null groups are a group of their own, before all others.  Rows with equal keys
are ordered by their leaves; null keys come first.  An empty table has no rows in
its manifest.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quiver.llm.storage import stored

FANOUT = 8
BLOCK = FANOUT ** 3
STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
NO_STEPS = "CAST(array() AS array<struct<before:string,after:string>>)"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its
    text, or a dash where it is null, so no two records are written alike."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")).cast("string"), F.lit(":"),
                                 f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings of ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _hash(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def _levels(block: pa.Table) -> list[list[str]]:
    """Nodes of a block's subtree, level by level, from its leaves to its root."""
    levels, width = [block.column("leaf").to_pylist()], min(block.column("width")[0].as_py(), BLOCK)
    while width > 1:
        below, width = levels[-1], -(-width // FANOUT)
        levels.append([_hash(below[i:i + FANOUT]) for i in range(0, len(below), FANOUT)])
    return levels


def _block_root(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    return pa.table({"tree": block.column("tree")[:1], "place": block.column("block")[:1],
                     "width": pa.array([-(-block.column("width")[0].as_py() // BLOCK)]),
                     "root": [_levels(block)[-1][0]]})


def _block_proofs(block: pa.Table, above: pa.Table) -> pa.Table:
    """Every leaf of a block with its siblings inside and above the block."""
    block = block.sort_by("place")
    levels, upper, proofs = _levels(block), above.column("proof")[0].as_py(), []
    for place in range(len(block)):
        steps = []
        for nodes in levels[:-1]:
            first = place - place % FANOUT
            steps.append({"before": "".join(nodes[first:place]),
                          "after": "".join(nodes[place + 1:first + FANOUT])})
            place //= FANOUT
        proofs.append(steps + upper)
    same = [pa.array(above.column(c).to_pylist() * len(block), pa.string()) for c in ("subroot", "root")]
    return pa.table([block.column("doc"), *same, pa.array(proofs, STEPS)],
                    ["doc", "subroot", "root", "proof"])


def _placed(leaves: DataFrame) -> DataFrame:
    """Sorted leaves with their ``place`` in their tree and its ``width``.

    Tasks number their rows alone; the table of rows per tree and task, which
    is as long as there are trees and tasks, tells where each one starts.
    """
    rows = stored(leaves.orderBy("tree", "key", "leaf")
                  .withColumn("row", F.monotonically_increasing_id()), "leaves")
    rows = rows.withColumn("task", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy("tree", "task").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(tree).alias("width"))
    place = F.col("row") + F.col("shift")
    return rows.join(runs, ["tree", "task"]).select(
        "tree", F.floor(place / BLOCK).alias("block"), place.alias("place"), "width", "leaf", "doc")


def _exchange(nodes: DataFrame, span: int) -> DataFrame:
    """One round: subtrees of ``span`` places swap roots with their neighbours.

    A tree's last subtree may have fewer members than seats; each then answers
    for several seats.  Trees no wider than ``span`` are complete and stay.
    """
    open_ = F.col("width") > span
    seat = F.col("place") % span
    members = F.least(F.lit(span), F.col("width") - (F.col("place") - seat))
    own = F.col("seat") == seat
    sent = nodes.withColumn("seat", F.explode(
        F.when(open_, F.sequence(seat, F.lit(span - 1).cast("long"), members)).otherwise(F.array(seat))))
    swapped = (sent.groupBy("tree", "width", F.floor(F.col("place") / (span * FANOUT)).alias("parent"), "seat")
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.floor(F.col("place") / span).alias("turn"), "root",
                   F.when(own, F.col("place")).alias("place"), F.when(own, F.col("proof")).alias("proof"))))
                    .alias("ring")))
    run = F.transform("ring", lambda node: node["root"])
    step = F.struct(F.array_join(F.slice("run", F.lit(1), F.col("turn")), "").alias("before"),
                    F.array_join(F.slice("run", F.col("turn") + 2, F.lit(FANOUT)), "").alias("after"))
    return (swapped.select("tree", "width", run.alias("run"), F.posexplode("ring").alias("turn", "node"))
            .where("node.place IS NOT NULL")
            .select("tree", "node.place", "width",
                    F.when(open_, F.sha2(F.array_join("run", ""), 256)).otherwise(F.col("node.root")).alias("root"),
                    F.when(open_, F.concat("node.proof", F.array(step))).otherwise(F.col("node.proof"))
                    .alias("proof")))


def climb(nodes: DataFrame) -> DataFrame:
    """The root of each tree and the siblings on the way to it, for every node.

    ``nodes`` has ``tree``, ``place`` from 0 on, the tree's ``width`` in nodes
    and the node itself as ``root``.
    """
    widest = nodes.agg(F.max("width")).first()[0] or 0
    nodes = nodes.select("tree", "place", "width", "root", F.expr(NO_STEPS).alias("proof"))
    span = 1
    while span < widest:
        nodes, span = _exchange(nodes, span), span * FANOUT
    return nodes


def manifest(docs: DataFrame, leaf: Column, key: str = "doc_id", group: str = "lang",
             **kept: Column) -> DataFrame:
    """Per row: its key, ``leaf``, the ``subroot`` of its group, the ``root`` of
    the table, the ``proof`` that joins them, and the columns of ``kept``."""
    doc = F.struct(F.col(key).alias(key), leaf.alias("leaf"), *[c.alias(name) for name, c in kept.items()])
    # An equals sign before each name keeps null groups apart and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _placed(docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("leaf"), doc.alias("doc")))

    blocks = leaves.select("tree", "block", "place", "width", "leaf").groupBy("tree", "block")
    roots = stored(blocks.applyInArrow(_block_root, "tree string, place long, width long, root string"), "block-roots")
    upper = stored(climb(roots), "block-proofs")

    by_name = Window.orderBy("tree")            # one row per group
    tops = stored(upper.where("place = 0").select(
        "tree", "root", (F.row_number().over(by_name) - 1).cast("long").alias("place"),
        F.count("*").over(Window.partitionBy()).alias("width")), "group-roots")
    last = climb(tops.withColumn("tree", F.lit(""))).select("place", F.col("root").alias("top"),
                                                           F.col("proof").alias("top_proof"))
    groups = tops.select("tree", "place").join(last, "place").drop("place")
    above = upper.join(groups, "tree").select(
        "tree", F.col("place").alias("block"), F.col("root").alias("subroot"), F.col("top").alias("root"),
        F.concat("proof", "top_proof").alias("proof"))
    proved = leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        _block_proofs, f"doc {leaves.schema['doc'].dataType.simpleString()}, subroot string, root string, "
                       "proof array<struct<before:string,after:string>>")
    return proved.select("doc.*", "subroot", "root", "proof")
