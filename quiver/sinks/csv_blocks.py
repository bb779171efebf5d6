"""One large CSV file written and read by many tasks.

A file on a shared mount can be filled at any place, so many tasks copy rows
into it, each into its own block.  To read such a file in ranges, a task has to
know which line breaks end a record.  Those are the ones outside quotes, and
whether a range begins inside quotes follows from the number of quotes before it.
"""

from __future__ import annotations

import os
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

BLOCK = 64 << 20        # bytes of the file that one task fills
RANGE = 16 << 20        # bytes of the file that one task reads
STEP = 1 << 20
QUOTE, NEWLINE = ord('"'), ord("\n")


def mounted(spark: SparkSession, path: str) -> str | None:
    """``path`` as tasks can open it, or None if it is not on a mounted file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    uri = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _csv_files(folder: str) -> list[tuple[str, int]]:
    return [(e.path, e.stat().st_size) for e in sorted(os.scandir(folder), key=lambda e: e.name)
            if e.name.endswith(".csv")]


def _one_task_each(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, max(1, len(rows))), schema)


def blocks(files: list[tuple[str, int]], block_bytes: int) -> list[tuple[int, list]]:
    """Where each block of the joined ``files`` (path, size) begins, and the
    pieces (path, start, length) that fill it."""
    out, at = [], 0
    for path, size in files:
        start = 0
        while start < size:
            if at % block_bytes == 0:
                out.append((at, []))
            n = min(size - start, block_bytes - at % block_bytes)
            out[-1][1].append((path, start, n))
            start, at = start + n, at + n
    return out


def _join_files(spark: SparkSession, files: list[tuple[str, int]], target: str, block_bytes: int) -> None:
    def fill(batches):
        for batch in batches:
            for block in batch.to_pylist():
                with open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as out:
                    out.seek(block["at"])
                    for piece in block["pieces"]:
                        with open(piece["path"], "rb") as source:
                            source.seek(piece["start"])
                            for done in range(0, piece["length"], STEP):
                                out.write(source.read(min(STEP, piece["length"] - done)))
                yield pa.RecordBatch.from_pydict({"at": [block["at"]]})

    _one_task_each(spark, blocks(files, block_bytes),
                   "at long, pieces array<struct<path: string, start: long, length: long>>") \
        .mapInArrow(fill, "at long").count()
    if os.path.getsize(target) != sum(size for _, size in files):
        raise OSError(f"{target} is not whole; is its folder shared by all executors?")


def write_one_file(df: DataFrame, path: str, folder: str, options: dict, block_bytes: int = BLOCK) -> None:
    """Overwrite ``path`` with one headed CSV file of ``df``; ``folder`` is the
    same place as tasks can open it.

    Rows are written in parallel to a scratch folder beside it and joined there.
    An earlier export stays until the new one is whole.
    """
    spark, (parent, name) = df.sparkSession, os.path.split(folder.rstrip("/"))
    scratch = os.path.join(parent, f".{name}-{uuid.uuid4().hex}")
    header = spark.createDataFrame([], df.schema).coalesce(1)
    try:
        df.write.options(**{**options, "header": "false"}).csv(f"file://{scratch}/rows")
        header.write.options(**options).csv(f"file://{scratch}/header")
        whole = f"{scratch}/whole"
        _join_files(spark, _csv_files(f"{scratch}/header") + _csv_files(f"{scratch}/rows"), whole, block_bytes)
        header.write.mode("overwrite").options(**options).csv(path)
        [(target, _)] = _csv_files(folder)
        checksum = os.path.join(folder, f".{os.path.basename(target)}.crc")
        if os.path.exists(checksum):        # that of the header alone
            os.remove(checksum)
        os.replace(whole, target)
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"file://{scratch}")
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


def _record_ends(data: bytes, inside: int) -> np.ndarray:
    """Places of the line breaks outside quotes; ``inside`` is 1 if ``data`` begins within quotes."""
    data = np.frombuffer(data, np.uint8)
    quotes = np.cumsum(data == QUOTE, dtype=np.uint8) & 1       # wraps at 256, which is even
    return np.flatnonzero((data == NEWLINE) & (quotes == inside))


def _odd_quotes(batches):
    for batch in batches:
        for part in batch.to_pylist():
            with open(part["path"], "rb") as source:
                source.seek(part["at"])
                odd = source.read(part["length"]).count(b'"') % 2
            yield pa.RecordBatch.from_pylist([{**part, "odd": odd}])


def _records(batches):
    """Records that follow a record's end within the range, so never the header.
    The last one is read to its own end."""
    for batch in batches:
        for part in batch.to_pylist():
            with open(part["path"], "rb") as source:
                source.seek(part["at"])
                data = source.read(part["length"])
                ends = _record_ends(data, part["inside"])
                if not len(ends):
                    continue
                last = [data[ends[-1] + 1:]]
                inside = last[0].count(b'"') % 2
                while more := source.read(STEP):
                    found = _record_ends(more, inside)
                    if len(found):
                        last.append(more[:found[0]])
                        break
                    last.append(more)
                    inside ^= more.count(b'"') % 2
            records = [data[a + 1:b] for a, b in zip(ends[:-1], ends[1:])] + [b"".join(last)]
            yield pa.RecordBatch.from_pydict(
                {"record": pa.array([r.decode("utf-8", "replace") for r in records if r], pa.string())})


def read_records(spark: SparkSession, files: list[tuple[str, int]], range_bytes: int = RANGE) -> DataFrame:
    """The text of every record of headed CSV ``files`` (path, size), without the headers."""
    ranges = [(path, at, min(range_bytes, size - at)) for path, size in files for at in range(0, size, range_bytes)]
    odd = {(r.path, r.at): r.odd for r in _one_task_each(spark, ranges, "path string, at long, length long")
           .mapInArrow(_odd_quotes, "path string, at long, length long, odd long").collect()}
    parts, inside = [], 0
    for path, at, length in ranges:
        inside = inside if at else 0
        parts.append((path, at, length, inside))
        inside ^= odd[path, at]
    return _one_task_each(spark, parts, "path string, at long, length long, inside long") \
        .mapInArrow(_records, "record string")
