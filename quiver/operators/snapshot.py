"""Current rows, time travel and change history of a collection.

Rules shared by every function here:

* a key's *newest version* is its insert-log row(s) with the greatest
  ``timestamp`` (at or before the cut, for time travel);
* a delete record ``(pk, timestamp, partition_id)`` removes the versions of
  its key that are strictly older than its own timestamp, in its partition,
  or in every partition when ``partition_id`` is NULL; equal timestamps do
  not delete;
* verbatim repeats of a row count once; when the newest timestamp is held by
  rows that differ in any column the key is *conflicted* and reported apart.

Plans are aggregations, not windows over the key: Spark combines each key's
rows map-side before the shuffle, so a key that owns a third of the log costs
one row per map task instead of one giant window partition.

Rows read from Parquet files are judged by a few narrow columns (key, version,
partition, digest, place in the files); only then are the columns that the
caller uses fetched for the live ones, without sorting them.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, functions as F

from .skew import comparable_row, restore_row, row_digest

PK = "pk"
TS = "timestamp"
PART = "partition_id"


@dataclass
class Snapshot:
    """Result of :func:`live_snapshot`: the live rows and the conflicted keys."""
    rows: DataFrame
    conflicts: DataFrame


def _cut(df: DataFrame, as_of: Optional[int]) -> DataFrame:
    return df if as_of is None else df.where(F.col(TS) <= F.lit(int(as_of)).cast("bigint"))


def newest_rows(inserts: DataFrame, pk: str = PK) -> DataFrame:
    """One row per key: the newest version, with ``_conflict`` set when rows
    that differ share the newest timestamp.

    ``max(struct(timestamp, row...))`` picks the newest row.  Whether rows
    that differ share the newest timestamp is read from row digests (see
    :func:`quiver.operators.skew.row_digest`): the greatest and the least
    digest at the newest timestamp agree exactly when every such row is the
    same (NULL equals NULL, NaN equals NaN).  Carrying digests instead of a
    second whole row halves what the shuffle moves per key.
    """
    cols = [c for c in inserts.columns if c != pk]
    if cols[0] != TS:
        cols = [TS] + [c for c in cols if c != TS]
    agg = inserts.groupBy(pk).agg(*newest_aggregates(inserts, cols))
    restored = restore_row(inserts, F.col("_hi"), cols)
    return agg.select(F.col(pk), *restored, conflict_flag().alias("_conflict"))


def newest_aggregates(inserts: DataFrame, cols) -> list:
    """Aggregates over a key's rows: the newest row (``_hi``) and the
    greatest / least row digest at the newest timestamp."""
    row = comparable_row(inserts, cols)
    digest = row_digest(inserts, cols)
    return [F.max(row).alias("_hi"),
            F.max(F.struct(F.col(TS).alias("ts"), digest.alias("d"))).alias("_dhi"),
            F.min(F.struct((-F.col(TS)).alias("neg_ts"), digest.alias("d"))).alias("_dlo")]


def placed_rows(inserts: DataFrame) -> Optional[DataFrame]:
    """``inserts`` with ``_place``, a hash of each row's file and its number in
    it, or None if the rows do not come from Parquet files."""
    place = F.xxhash64(F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    try:
        return inserts.select("*", place.alias("_place"))
    except AnalysisException:
        return None


def newest_places(placed: DataFrame, pk: str = PK) -> DataFrame:
    """One narrow row per key: version, partition and ``_place`` of a newest
    row, and ``_conflict`` as in :func:`newest_rows`."""
    digest = row_digest(placed, [c for c in placed.columns if c not in (pk, "_place")])
    narrow = placed.select(pk, TS, PART, "_place", digest.alias("_digest"))
    return narrow.groupBy(pk).agg(
        F.max(F.struct(F.col(TS).alias("ts"), F.col("_digest").alias("d"), "_place", PART)).alias("_dhi"),
        F.min(F.struct((-F.col(TS)).alias("neg_ts"), F.col("_digest").alias("d"))).alias("_dlo"),
    ).select(pk, F.col("_dhi.ts").alias(TS), F.col("_dhi")[PART].alias(PART), "_dhi._place",
             conflict_flag().alias("_conflict"))


def rows_at(placed: DataFrame, chosen: DataFrame, pk: str = PK) -> DataFrame:
    """The rows of ``placed`` that ``chosen`` names by key, version and place.
    The narrow side is hashed, so whole rows are shuffled but never sorted, and
    a key with many rows is spread by their places."""
    names = chosen.select(F.col(pk).alias("_key"), F.col(TS).alias("_version"), F.col("_place").alias("_at"))
    same = (F.col("_place") == F.col("_at")) & F.col(pk).eqNullSafe(F.col("_key")) \
        & F.col(TS).eqNullSafe(F.col("_version"))
    return placed.join(names.hint("shuffle_hash"), same, "left_semi").drop("_place")


def conflict_flag():
    return ~F.coalesce(F.col("_dhi.d") == F.col("_dlo.d"), F.lit(False))


def latest_deletes(deletes: DataFrame, pk: str = PK) -> DataFrame:
    """Greatest delete version per (key, partition); NULL partition = all."""
    return deletes.groupBy(pk, PART).agg(F.max(TS).alias("_del_ts"))


def apply_deletes(rows: DataFrame, deletes: DataFrame, pk: str = PK) -> DataFrame:
    """Drop rows removed by a strictly later delete of the same key whose
    partition is NULL or equal to the row's.  ``rows`` has one row per key."""
    d = latest_deletes(deletes, pk).withColumnRenamed(pk, "_dpk").withColumnRenamed(PART, "_dpart")
    cond = ((F.col(pk) == F.col("_dpk")) & (F.col("_del_ts") > F.col(TS))
            & (F.col("_dpart").isNull() | (F.col("_dpart") == F.col(PART))))
    return rows.join(d, cond, "left_anti")


def live_snapshot(inserts: DataFrame, deletes: DataFrame, as_of: Optional[int] = None,
                  pk: str = PK) -> Snapshot:
    """Current rows (or the rows as of version ``as_of``).

    Returns a :class:`Snapshot`: ``rows`` has one row per live key with the
    insert log's columns unchanged; ``conflicts`` lists ``(pk, timestamp)`` of
    keys left out because their newest version is ambiguous.  ``inserts`` may be
    filtered and projected after reading, but not exploded: a row of a file
    stands for one insert.
    """
    ins, dels = _cut(inserts, as_of), _cut(deletes, as_of)
    placed = placed_rows(ins)
    newest = newest_rows(ins, pk) if placed is None else newest_places(placed, pk)
    live = apply_deletes(newest.where(~F.col("_conflict")).drop("_conflict"), dels, pk)
    if placed is not None:
        live = rows_at(placed, live, pk)
    live = live.select(*inserts.columns)
    conflicts = newest.where(F.col("_conflict")).select(pk, TS)
    return Snapshot(live, conflicts)


def key_states(inserts: DataFrame, deletes: DataFrame, cuts: Sequence[Optional[int]],
               pk: str = PK) -> DataFrame:
    """Per key and cut: the newest version at or before the cut and whether
    the key is live then.

    Output ``(pk, cut, version, live)`` where ``cut`` indexes ``cuts`` (None =
    no cut).  A delete matches when its partition is NULL or equals the
    partition of any row holding the newest version.  Content conflicts are
    ignored.  Keys without an insert at or before a cut have no row for it.
    """
    def bound(t):
        return F.lit(True) if t is None else (F.col(TS) <= F.lit(int(t)).cast("bigint"))

    iv = inserts.select(pk, TS, PART)
    versions = iv.groupBy(pk).agg(*[F.max(F.when(bound(t), F.col(TS))).alias(f"_v{i}")
                                    for i, t in enumerate(cuts)])
    states = versions.select(pk, F.explode(F.array(*[
        F.struct(F.lit(i).alias("cut"), F.col(f"_v{i}").alias("version"))
        for i in range(len(cuts))])).alias("_s")).select(pk, "_s.cut", "_s.version") \
        .where(F.col("version").isNotNull())
    # Partitions holding each state's version: join on (pk, version), which
    # spreads even a hot key because its versions differ.
    held = iv.distinct().join(states.withColumnRenamed("version", TS), [pk, TS]) \
        .withColumnRenamed(TS, "version")
    dl = deletes.groupBy(pk, PART).agg(*[F.max(F.when(bound(t), F.col(TS))).alias(f"_d{i}")
                                         for i, t in enumerate(cuts)])
    dl = dl.select(F.col(pk).alias("_dpk"), F.col(PART).alias("_dpart"),
                   F.array(*[F.col(f"_d{i}") for i in range(len(cuts))]).alias("_dts"))
    cond = (F.col(pk) == F.col("_dpk")) & (F.col("_dpart").isNull() | (F.col("_dpart") == F.col(PART)))
    flagged = held.join(dl, cond, "left").withColumn(
        "_deleted", F.coalesce(F.element_at(F.col("_dts"), F.col("cut") + 1) > F.col("version"),
                               F.lit(False)))
    return flagged.groupBy(pk, "cut", "version").agg((~F.bool_or("_deleted")).alias("live"))


def changes_between(inserts: DataFrame, deletes: DataFrame, t1: int, t2: int,
                    pk: str = PK) -> DataFrame:
    """Keys whose state differs between versions ``t1`` and ``t2``.

    ``change`` is 'insert' (not live at t1, live at t2), 'delete' (live at t1,
    not at t2) or 'update' (live at both with different newest versions).
    """
    st = key_states(inserts, deletes, [t1, t2], pk)
    s1 = st.where("cut = 0").select(pk, F.col("version").alias("version_before"), F.col("live").alias("_l1"))
    s2 = st.where("cut = 1").select(pk, F.col("version").alias("version_after"), F.col("live").alias("_l2"))
    j = s1.join(s2, pk, "full_outer")
    l1, l2 = F.coalesce(F.col("_l1"), F.lit(False)), F.coalesce(F.col("_l2"), F.lit(False))
    change = (F.when(~l1 & l2, "insert").when(l1 & ~l2, "delete")
              .when(l1 & l2 & (F.col("version_before") != F.col("version_after")), "update"))
    return (j.withColumn("change", change).where(F.col("change").isNotNull())
            .select(pk, "change", "version_before", "version_after"))


def key_history(inserts: DataFrame, deletes: DataFrame, pk: str = PK) -> DataFrame:
    """Write history per inserted key: copies, versions, range, deletes, live."""
    hist = inserts.groupBy(pk).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(TS).alias("n_versions"),
        F.min(TS).alias("first_version"),
        F.max(TS).alias("last_version"),
        F.count_distinct("segment_id").alias("n_segments"))
    n_del = deletes.groupBy(pk).agg(F.count(F.lit(1)).alias("n_deletes"))
    live = key_states(inserts, deletes, [None], pk).select(pk, "live")
    return (hist.join(n_del, pk, "left").join(live, pk, "left")
            .select(pk, "n_rows", "n_versions", "first_version", "last_version",
                    F.coalesce("n_deletes", F.lit(0)).cast("bigint").alias("n_deletes"),
                    "n_segments", F.col("live").alias("is_live")))


def delete_effects(inserts: DataFrame, deletes: DataFrame, pk: str = PK) -> DataFrame:
    """Classify each distinct delete record by what it removes.

    For a delete at time ``t``, ``removed_versions`` counts the distinct
    insert timestamps of its key below ``t`` in its partition (or in all
    partitions when its partition is NULL).  Distinct versions (per
    partition, and across partitions) and the deletes are sorted together by
    (key, scope, time) - a delete before a version of equal time - and a
    segmented running count of versions gives each delete its count.  No
    delete is paired with the versions of its key, and a key with many
    versions or deletes is split over tasks by the range-partitioned sort.
    """
    from .ranking import running_count
    records = deletes.groupBy(pk, TS, PART).agg(F.count(F.lit(1)).alias("n_copies"))
    known = inserts.where(F.col(pk).isNotNull()).select(pk).distinct().withColumn("_known", F.lit(True))
    # Scope of a delete: its partition, or every partition (-1 marks "all").
    ALL = -1
    scope = F.coalesce(F.col(PART), F.lit(ALL).cast("bigint"))
    ins = inserts.where(F.col(pk).isNotNull() & F.col(TS).isNotNull())
    per_part = ins.select(pk, F.col(PART).alias("_scope"), TS).distinct()
    every = ins.select(pk, TS).distinct().withColumn("_scope", F.lit(ALL).cast("bigint"))
    versions = per_part.unionByName(every).withColumn("_kind", F.lit(1)).withColumn("_w", F.lit(1).cast("bigint"))
    dels = (records.select(pk, scope.alias("_scope"), TS).distinct()
            .withColumn("_kind", F.lit(0)).withColumn("_w", F.lit(0).cast("bigint")))
    both = versions.unionByName(dels)
    counted = running_count(both, [pk, "_scope"], [F.col(TS).asc(), F.col("_kind").asc()], "_w",
                            out="removed_versions")
    removed = counted.where(F.col("_kind") == 0).select(pk, "_scope", TS, "removed_versions")
    out = (records.withColumn("_scope", scope).join(removed, [pk, "_scope", TS], "left")
           .join(known, pk, "left"))
    rv = F.coalesce(F.col("removed_versions"), F.lit(0)).cast("bigint")
    effect = (F.when(F.col("_known").isNull(), "unknown_key").when(rv == 0, "no_effect")
              .otherwise("removes_versions"))
    return out.select(pk, TS, PART, "n_copies", rv.alias("removed_versions"), effect.alias("effect"))
