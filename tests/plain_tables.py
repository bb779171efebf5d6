"""Tables of a folder as plain Python rows, and their current rows, for tests."""

import math

import pyarrow.parquet as pq

DIM = 64


def rows_of(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def plain(value):
    """A value that compares like Spark groups it: NaN equals NaN, maps without order."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value + 0.0
    if isinstance(value, dict):
        return tuple(sorted((k, plain(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        if value and all(isinstance(v, tuple) for v in value):
            return tuple(sorted((k, plain(v)) for k, v in value))
        return tuple(map(plain, value))
    return getattr(value, "replace", lambda **_: value)(tzinfo=None) if hasattr(value, "tzinfo") else value


def newest(rows):
    """{pk: row} of the newest versions, and the keys whose newest rows differ."""
    top, live, conflicts = {}, {}, set()
    for row in rows:
        top[row["pk"]] = max(row["timestamp"], top.get(row["pk"], row["timestamp"]))
    for row in rows:
        if row["timestamp"] == top[row["pk"]]:
            same = live.setdefault(row["pk"], row)
            if {k: plain(v) for k, v in same.items()} != {k: plain(v) for k, v in row.items()}:
                conflicts.add(row["pk"])
    return {pk: row for pk, row in live.items() if pk not in conflicts}, conflicts


def current(folder):
    """{pk: row} of a collection's current rows, and its conflicted keys."""
    live, conflicts = newest(rows_of(folder, "insert_log"))
    for d in rows_of(folder, "delete_log"):
        row = live.get(d["pk"])
        if row and d["timestamp"] > row["timestamp"] and d["partition_id"] in (None, row["partition_id"]):
            del live[d["pk"]]
    return live, conflicts


def cosine(a, b):
    """Cosine similarity of two vectors, None if the first is not valid."""
    if a is None or len(a) != DIM or any(x is None or not math.isfinite(x) for x in a):
        return None
    norm = math.sqrt(sum(x * x for x in a))
    return sum(x * y for x, y in zip(a, b, strict=True)) / (norm * math.sqrt(sum(y * y for y in b))) if norm else None
