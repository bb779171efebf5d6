"""Near-duplicate documents: a Jaccard join on word n-grams, cut vertically.

Two documents link when their sets of n-grams overlap by ``percent`` of the
union.  The n-gram domain is cut into ``FRAGMENTS`` ranges; each range counts
its part of a pair's overlap alone, and the parts are summed per pair.

Three exact bounds keep the candidates few.  A document that links may lack only
a small share of its n-grams in the other one, so

* of its ``2 * lack + 2`` n-grams with the least hashes, more than ``lack`` are
  among those of the other one too, for any ``percent`` above 50;
* the first ``lack + 1`` n-grams in order of rarity hold one that both have;
* n-grams found nowhere else count against both sizes.

Large groups are joined to one central member first.  Afterwards only pairs
from different groups are compared, and in them one side never comes from an
n-gram's largest group, so the work does not grow with the square of a group.
No candidate is capped or sampled.

Null texts and texts without words have no n-grams and link with nothing.  A
text with fewer words than an n-gram has its whole sequence as its only one.
Keys should be unique; rows repeated with their text are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.components import components
from quiver.llm.storage import stored
from quiver.llm.text import let, lower_ascii, shingle_hashes, text_of, words_of

FRAGMENTS = 4           # ranges of the n-gram hashes, a power of two


def ngram_set(text: Column, width: int) -> Column:
    """The different n-grams of a text as sorted 64-bit hashes."""
    return let(words_of(lower_ascii(text_of(text))),
               lambda words: F.sort_array(F.array_distinct(shingle_hashes(words, width))))


def lacking(size: Column, percent: int) -> Column:
    """Most n-grams of a document that a linked one can be without."""
    return F.floor(size * (100 - percent) / 100).cast("int")


def _with_partners(sets: DataFrame, percent: int) -> DataFrame:
    """Keys of documents with more than ``lack`` of their first n-grams among the
    first of others."""
    parts = sets.where("n > 0").select("doc_id", "lack", F.explode("first").alias("gram"))
    shared = parts.groupBy("gram").count().where("count > 1").select("gram")
    return (parts.join(shared, "gram").groupBy("doc_id", "lack").count()
            .where("count > lack").select("doc_id"))


def _by_rarity(sets: DataFrame) -> DataFrame:
    """Each set with its ``common`` n-grams, those that others have too, rarest
    first."""
    grams = sets.select("id", "n", F.explode("grams").alias("gram"))
    seen = grams.groupBy("gram").agg(F.count("*").alias("seen")).where("seen > 1")
    return (grams.join(seen, "gram").groupBy("id", "n")
            .agg(F.sort_array(F.collect_list(F.struct("seen", "gram"))).alias("common"))
            .select("id", "n", F.transform("common", lambda x: x["gram"]).alias("common")))


def _fits(percent: int) -> Column:
    """Whether two sets can link whose first n-gram in common is this one: what
    either has before it, or has alone, is missing in the other."""
    most = "least(x.room - x.place, y.room - y.place)"
    return F.expr(f"{100 + percent} * {most} >= {percent} * (x.n + y.n)")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that overlap enough, from overlaps counted fragment by fragment."""
    def fragment(grams: Column, i: Column) -> Column:
        unused = 64 - (FRAGMENTS - 1).bit_length()
        return F.filter(grams, lambda g: F.shiftrightunsigned(g, unused) == i)

    cut = sets.select("id", "n", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(FRAGMENTS - 1)),
        lambda i: F.struct(i.alias("part"), fragment(F.col("common"), i).alias("grams")))).alias("f"))
    left = cut.select(F.col("id").alias("a"), F.col("n").alias("n_a"), "f.part",
                      F.col("f.grams").alias("grams_a"))
    right = cut.select(F.col("id").alias("b"), F.col("n").alias("n_b"), "f.part",
                       F.col("f.grams").alias("grams_b"))
    overlap = F.sum(F.size(F.array_intersect("grams_a", "grams_b")))
    return (pairs.join(left, "a").join(right, ["b", "part"])
            .groupBy("a", "b", "n_a", "n_b").agg(overlap.alias("both"))
            .where(f"100 * both >= {percent} * (n_a + n_b - both)").select("a", "b"))


def link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``id`` and ``component`` of the sets (id, n, grams) that link with a
    smaller id, directly or through others."""
    sets = stored(_by_rarity(sets), "ngram-sets")
    room = F.size("common")
    first = stored(
        sets.withColumn("room", room).withColumn("lack", lacking(F.col("n"), percent))
        .withColumn("first", F.slice("common", F.lit(1), F.greatest(
            F.lit(0), F.col("lack") + 1 - (F.col("n") - F.col("room")))))
        .select("id", "n", "room", F.posexplode("first").alias("place", "gram")), "ngram-prefixes")

    centre = first.groupBy("gram").agg(
        F.max(F.struct((F.col("room") / F.col("n")).alias("share"), (-F.col("id")).alias("rank"),
                       "n", "room", "place")).alias("c")
    ).selectExpr("gram", "-c.rank AS id", "c.n", "c.room", "c.place")
    stars = (first.alias("x").join(centre.alias("y"), "gram").where("x.id != y.id").where(_fits(percent))
             .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    links = stored(_links(stars, sets, percent), "links")
    groups = components(links)

    placed = (first.join(groups, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    sizes = placed.groupBy("gram", "component").count().groupBy("gram").agg(
        F.count("*").alias("groups"), F.max(F.struct("count", "component")).alias("top"))
    placed = stored(placed.join(sizes.where("groups > 1").selectExpr("gram", "top.component AS top"),
                                "gram"), "ngram-groups")
    rest = (placed.alias("x").join(
        placed.where("component != top").alias("y"),
        (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component"))
        & _fits(percent))
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()
        .join(stars, ["a", "b"], "left_anti"))
    return components(links.union(_links(rest, sets, percent)))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Number of n-grams and component of every document; a component is named
    by its smallest key."""
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = F.size("grams")
    sets = stored(
        docs.select("doc_id", ngram_set(F.col("text"), width).alias("grams"))
        .select("doc_id", size.alias("n"), lacking(size, percent).alias("lack"),
                F.xxhash64("grams").alias("mark"), F.xxhash64(F.lit(1), "grams").alias("mark2"),
                F.slice("grams", F.lit(1), 2 * lacking(size, percent) + 2).alias("first")),
        "ngram-marks")
    same = ["n", "mark", "mark2"]
    members = sets.select("doc_id", *same)
    # Documents with equal sets are one node, named by the smallest key.
    nodes = stored(members.where("n > 0").groupBy(same).agg(F.min("doc_id").alias("node")), "ngram-nodes")
    chosen = stored(_with_partners(sets, percent).join(
        nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi"), "ngram-chosen")
    full = (docs.join(chosen, "doc_id")
            .select(F.col("doc_id").alias("id"), ngram_set(F.col("text"), width).alias("grams"))
            .select("id", F.size("grams").alias("n"), "grams"))
    found = link_sets(stored(full, "ngram-candidates"), percent)
    named = nodes.join(found.withColumnRenamed("id", "node"), "node", "left").select(
        *same, F.coalesce("component", "node").alias("component"))
    return members.join(named, same, "left").select(
        F.col("doc_id").alias(key), F.col("n").cast("long").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), width=3, percent=90)
