"""Mixing sources to target weights by entropy balancing.

Each source should supply a target number of words.  Among all ways to do so,
entropy balancing picks document rates closest to given base rates.  The dual
of that convex problem has one multiplier per source, and the solution is an
exponential tilt: a document is taken ``min(cap, base * exp(multiplier))``
times.  Newton steps, each one aggregation over a histogram of base rates, find
the multipliers; rates are then rounded into whole copies so that each source
stays close to its target.

Everything is DataFrame expressions.  Null and empty texts have no words and
are taken zero or more times at no cost; a null source is a source of its own;
repeated rows are separate documents.  An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quiver.llm.storage import stored
from quiver.llm.text import count_words

WEIGHTS = (5, 2, 1)     # of the sources in order, repeating
SHARE = 1.5             # words in the mix, relative to all words there are
CAP = 2.0               # most often that a document is taken
HALF_BASE = 100         # words at which a document's base rate is one half
TOLERANCE = 1e-7        # of a source's target
GROUP_ROWS = 256        # documents rounded together


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE,
                   cap: float = CAP) -> DataFrame:
    """One row per source with its ``target`` in words.

    Sources share the mix by weight; one that would exceed ``cap`` times its
    words stops there, and the others take over the rest.  With sources in
    order of words per weight, the level that the open ones reach follows from
    running sums.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    level = ((share * F.sum("source_size").over(everything)
              - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    return (sizes.groupBy("source")
            .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
            .withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
            .withColumn("most", cap * F.col("source_size"))
            .withColumn("room", F.col("most") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("room") > F.col("level"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.coalesce(
                F.least("most", F.col("weight") * F.col("level")), F.col("most")))
            .select("source", "source_size", "source_docs", "target"))


def tilted(base: Column, multiplier: Column, cap: float) -> Column:
    return F.least(F.lit(cap), base * F.exp(multiplier))


def balance(sizes: DataFrame, targets: DataFrame, cap: float = CAP,
            tolerance: float = TOLERANCE) -> DataFrame:
    """``targets`` with the ``multiplier`` that makes each source meet its own.

    ``sizes`` has source, size and base rate per document.  Each step is a
    Newton step on the dual, or a bisection where that would leave the interval
    known to hold the root.
    """
    bars = stored(sizes.where("size > 0").groupBy("source", "base")
                  .agg(F.sum("size").alias("words")), "mix-histogram")
    ends = bars.groupBy("source").agg(F.min("base").alias("least"), F.max("base").alias("most"))
    state = stored(
        targets.alias("t").join(ends.alias("e"), F.expr("t.source <=> e.source"))
        .selectExpr("t.source", "target", "ln(target / (source_size * most)) AS low",
                    f"ln({cap} / least) AS high", f"target >= {cap} * source_size AS full")
        .withColumn("multiplier", F.when(F.col("full"), F.col("high"))
                    .otherwise(F.greatest("low", F.least("high", F.lit(0.0)))))
        .drop("full")
        .withColumn("gap", F.lit(1.0)), "mix-state")
    while (state.agg(F.max("gap")).first()[0] or 0) > tolerance:
        rate = tilted(F.col("base"), F.col("multiplier"), cap)
        sums = (bars.alias("b").join(state.alias("s"), F.expr("b.source <=> s.source"))
                .groupBy("s.source", "target", "low", "high", "multiplier")
                .agg(F.sum(F.col("words") * rate).alias("taken"),
                     F.sum(F.when(rate < cap, F.col("words") * rate).otherwise(0)).alias("slope")))
        over = F.col("taken") > F.col("target")
        gap = F.abs(F.col("taken") / F.col("target") - 1)
        state = stored(
            sums.withColumn("gap", F.when(F.col("high") - F.col("low") < 1e-12, 0.0).otherwise(gap))
            .withColumn("high", F.when(over, F.col("multiplier")).otherwise(F.col("high")))
            .withColumn("low", F.when(over, F.col("low")).otherwise(F.col("multiplier")))
            .withColumn("step", F.expr("multiplier - try_divide(taken - target, slope)"))
            .withColumn("multiplier", F.when(F.col("gap") <= tolerance, F.col("multiplier"))
                        .when(F.expr("step > low AND step < high"), F.col("step"))
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select("source", "target", "low", "high", "multiplier", "gap"), "mix-state")
    found = state.select(F.col("source").alias("solved"), F.round("multiplier", 6).alias("multiplier"))
    return (targets.join(found, F.col("source").eqNullSafe(F.col("solved")), "left")
            .drop("solved").fillna(0.0, ["multiplier"]))


def whole_copies(rated: DataFrame) -> DataFrame:
    """Round each document's ``rate`` up or down into ``copies``.

    Documents of a source are dealt into small groups by a hash of their key.
    Within a group, from the largest down, each takes the rounding that brings
    the words taken so far closest to the words due.
    """
    def round_one(state: Column, doc: Column) -> Column:
        size = F.greatest(doc["size"], F.lit(1))
        low = F.floor(doc["rate"])
        nearest = F.round(doc["rate"] + state["due"] / size)
        copies = F.least(F.greatest(nearest, low), F.ceil(doc["rate"])).cast("long")
        return F.struct(
            (state["due"] + (doc["rate"] - copies) * doc["size"]).alias("due"),
            F.concat(state["done"], F.array(F.struct(
                doc["doc_id"].alias("doc_id"), doc["size"].alias("size"),
                copies.alias("copies")))).alias("done"))

    lot = F.pmod(F.xxhash64("doc_id", "size"), F.ceil(F.col("source_docs") / GROUP_ROWS))
    start = F.struct(F.lit(0.0).alias("due"),
                     F.expr("CAST(array() AS array<struct<doc_id:bigint,size:bigint,copies:bigint>>)")
                     .alias("done"))
    return (rated.groupBy("source", "source_size", "target", lot.alias("lot"))
            .agg(F.sort_array(F.collect_list(F.struct("size", "doc_id", "rate")), asc=False)
                 .alias("docs"))
            .select("source", "source_size", "target",
                    F.explode(F.aggregate("docs", start, round_one, lambda s: s["done"])).alias("d"))
            .select("d.doc_id", "source", "d.size", "source_size", "target", "d.copies"))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        weights=WEIGHTS, share: float = SHARE, cap: float = CAP,
        half_base: float = HALF_BASE) -> DataFrame:
    """How many ``copies`` of each document the mix takes.

    Longer documents have a higher base rate (``size / (size + half_base)``),
    so fragments give way first where a source has more than it needs.
    """
    sizes = stored(docs.select(
        F.col(key).cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"),
        count_words(F.col(text)).alias("size")), "mix-sizes")
    sizes = sizes.withColumn("base", F.col("size") / (F.col("size") + half_base))
    targets = stored(source_targets(sizes, weights, share, cap), "mix-targets")
    solved = stored(balance(sizes, targets, cap), "mix-rates")
    rated = (sizes.alias("d").join(solved.alias("s"), F.expr("d.source <=> s.source"))
             .select("doc_id", "d.source", "size", "source_size", "source_docs", "target",
                     tilted(F.col("base"), F.col("multiplier"), cap).alias("rate")))
    return whole_copies(rated).withColumnRenamed("doc_id", key)


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return mix(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")
