"""Ranks over a whole table without a single-partition window.

``rank() OVER (ORDER BY ...)`` with no PARTITION BY sends every row to one
task.  :func:`global_rank` instead lets Spark range-partition and sort the
table (equal keys always share a partition), numbers rows inside each sorted
partition, then adds each partition's offset: the row count of all earlier
partitions, a list as long as the partition count.
"""

from __future__ import annotations

from typing import Sequence

import numpy as np
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ..session import cut_lineage


def _key_parts(df: DataFrame, key_cols: Sequence[str]) -> tuple:
    """Per key column a class (0 value, 1 NaN, 2 NULL) and a NULL-free value,
    so key equality survives the trip to pandas (where NULL becomes NaN)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols, names = [], []
    for i, c in enumerate(key_cols):
        x = F.col(c)
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            cls = F.when(x.isNull(), 2).when(F.isnan(x), 1).otherwise(0)
            val = F.when(cls == 0, x).otherwise(F.lit(0.0)).cast("double")
        else:
            cls = F.when(x.isNull(), 2).otherwise(0)
            val = F.coalesce(x.cast("long"), F.lit(0).cast("long"))
        cols += [cls.cast("int").alias(f"_kc{i}"), val.alias(f"_kv{i}")]
        names += [f"_kc{i}", f"_kv{i}"]
    return cols, names


def _local_ranks(part_names: Sequence[str], rank_col: str):
    def run(batches):
        pid = TaskContext.get().partitionId()
        seen, last_key, last_rank = 0, None, 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            # Column by column: stacked together, 64-bit keys would become doubles.
            keys = np.empty((n, len(part_names)), object)
            for i, name in enumerate(part_names):
                keys[:, i] = pdf[name].to_numpy()
            prev = np.empty_like(keys)
            prev[1:] = keys[:-1]
            if last_key is not None:
                prev[0] = last_key
            same = np.all(prev == keys, axis=1)
            if last_key is None:
                same[0] = False
            pos = np.arange(seen + 1, seen + n + 1, dtype=np.int64)
            starts = np.where(same, 0, pos)
            if same[0]:
                starts[0] = last_rank
            ranks = np.maximum.accumulate(starts)
            out = pdf.drop(columns=list(part_names))
            out[rank_col] = ranks
            out["_pid"] = np.int32(pid)
            seen += n
            last_key = keys[-1].copy()
            last_rank = int(ranks[-1])
            yield out
    return run


def global_rank(df: DataFrame, order: Sequence[Column], key_cols: Sequence[str],
                rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows strictly before the row in
    ``order``; rows equal on ``key_cols`` (the columns ``order`` sorts by)
    share a rank.  The sorted, locally ranked table is checkpointed to the
    shared checkpoint folder so the offset pass does not sort again."""
    parts, names = _key_parts(df, key_cols)
    # pandas turns NaN into NULL on the way back to Arrow; carry a NaN flag
    # for every floating column and restore the NaNs in Spark afterwards.
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    flags = [F.isnan(F.col(c)).alias(f"_nan_{c}") for c in floats]
    sorted_df = df.select("*", *flags, *parts).orderBy(*order)
    schema = T.StructType(list(df.schema.fields) + [
        T.StructField(f"_nan_{c}", T.BooleanType()) for c in floats] + [
        T.StructField(rank_col, T.LongType()), T.StructField("_pid", T.IntegerType())])
    local = sorted_df.mapInPandas(_local_ranks(names, rank_col), schema)
    for c in floats:
        local = local.withColumn(c, F.when(F.col(f"_nan_{c}"), F.lit(float("nan")).cast(
            df.schema[c].dataType)).otherwise(F.col(c))).drop(f"_nan_{c}")
    local = cut_lineage(local)
    counts = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).orderBy("_pid").collect()
    offsets, total = {}, 0
    for r in counts:
        offsets[int(r["_pid"])] = total
        total += int(r["n"])
    if not offsets:
        return local.drop("_pid")
    omap = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o).cast("bigint"))])
    return local.withColumn(rank_col, F.col(rank_col) + F.element_at(omap, F.col("_pid"))).drop("_pid")


def _local_group_sums(n_group: int, weight: str, out: str):
    def run(batches):
        pid = TaskContext.get().partitionId()
        last_key, running = None, 0
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            keys = np.column_stack([pdf[f"_g{i}"].to_numpy() for i in range(n_group)]).astype(object)
            w = pdf[weight].to_numpy(dtype=np.int64)
            prev = np.empty_like(keys)
            prev[1:] = keys[:-1]
            if last_key is not None:
                prev[0] = last_key
            same = np.all(prev == keys, axis=1)
            if last_key is None:
                same[0] = False
            # Sums start anew with each group; the first may go on from the last batch.
            total = np.cumsum(w) - w
            begins = np.concatenate([[-running], total[~same]])
            before = total - begins[np.cumsum(~same)]
            running = before[-1] + w[-1]
            out_df = pdf.copy()
            out_df[out] = before
            out_df["_pid"] = np.int32(pid)
            last_key = keys[-1].copy()
            yield out_df
    return run


def running_count(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                  weight: str, out: str = "_before") -> DataFrame:
    """Per row, the sum of ``weight`` over the rows of its group that come
    strictly before it in ``order`` (a segmented prefix sum).

    Spark range-partitions and sorts by (group, order), so a group holding a
    large share of the rows is split over several tasks.  Each task sums
    within its partition; a group that continues from earlier partitions
    receives their total as a carry.  Only each partition's first and last
    group - at most two rows per partition - reach the driver.  Group columns
    must be non-NULL."""
    parts = [F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)]
    sorted_df = df.select("*", *parts).orderBy(*[F.col(f"_g{i}") for i in range(len(group_cols))], *order)
    schema = T.StructType(list(sorted_df.schema.fields) + [
        T.StructField(out, T.LongType()), T.StructField("_pid", T.IntegerType())])
    local = cut_lineage(sorted_df.mapInPandas(_local_group_sums(len(group_cols), weight, out), schema))
    gkeys = [f"_g{i}" for i in range(len(group_cols))]
    ends = (local.groupBy("_pid", *gkeys).agg(F.sum(weight).alias("_total"), F.min(out).alias("_first"))
            .withColumn("_rank_first", F.row_number().over(Window.partitionBy("_pid").orderBy(*gkeys)))
            .withColumn("_rank_last", F.row_number().over(Window.partitionBy("_pid").orderBy(
                *[F.col(g).desc() for g in gkeys])))
            .where((F.col("_rank_first") == 1) | (F.col("_rank_last") == 1))
            .select("_pid", *gkeys, "_total", "_rank_first", "_rank_last").collect())
    by_pid = {}
    for r in ends:
        by_pid.setdefault(int(r["_pid"]), {})["first" if r["_rank_first"] == 1 else "last"] = r
        if r["_rank_first"] == 1 and r["_rank_last"] == 1:
            by_pid[int(r["_pid"])]["last"] = r
    carries, carry_key, carry = {}, None, 0
    for pid in sorted(by_pid):
        first, last = by_pid[pid]["first"], by_pid[pid]["last"]
        fk = tuple(first[g] for g in gkeys)
        if carry_key is not None and fk == carry_key and carry:
            carries[pid] = (fk, carry)
        lk = tuple(last[g] for g in gkeys)
        whole = fk == lk
        if whole and carry_key == lk:
            carry += int(last["_total"])
        else:
            carry = int(last["_total"])
        carry_key = lk
    result = local
    if carries:
        cmap = F.create_map(*[x for pid, (key, c) in carries.items() for x in (
            F.lit(pid), F.struct(*[F.lit(v).alias(f"k{i}") for i, v in enumerate(key)], F.lit(c).cast("bigint").alias("c")))])
        hit = F.element_at(cmap, F.col("_pid"))
        match = F.lit(True)
        for i, g in enumerate(gkeys):
            match = match & (F.col(g) == hit[f"k{i}"])
        result = local.withColumn(out, F.col(out) + F.when(hit.isNotNull() & match, hit["c"]).otherwise(F.lit(0)))
    return result.drop("_pid", *gkeys)
