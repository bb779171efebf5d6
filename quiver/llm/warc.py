"""Web pages written to WARC archives and read back in parallel.

Archives are plain WARC 1.1 files.  A page whose payload was already written
under a smaller key becomes a revisit record that names the first one.

An archive is read in byte ranges.  A range cannot tell a record from a payload
that quotes one, so each task lists every place that looks like a record, with
the offset where the chain of records from there leaves the range.  Pointer
jumping from the start of the file along these offsets finds the one true entry
of each range, and records are read from the entries on; quoted headers are
never reached.

Null pages have an empty payload, null addresses no target field.  Payloads
below ``LEAST_SHARED`` bytes are always stored, and so are those of pages without
a key.  Rows that share a key are written one by one, each by its own payload; if
that key is a payload's smallest, all of its rows with that payload store it.
Archives of an empty table are an empty set of files.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quiver.llm.storage import stored
from quiver.session import work_dir

MAGIC = b"WARC/1.1\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEAST_SHARED = 100      # bytes
RANGE = 4 << 20         # bytes of an archive that one row of work covers
HEADER_STEP = 4096


def record(page: dict, payload: bytes, date: str) -> bytes:
    """One WARC record; ``page`` has page_id, url, digest and refers_to."""
    revisit = page["refers_to"] is not None
    block = HTTP if revisit else HTTP + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s+", "%20", page["url"] or ""),
        "WARC-Refers-To": f"<urn:page:{page['refers_to']}>" if revisit else "",
        "WARC-Profile": PROFILE if revisit else "",
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return MAGIC + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_head(source, at: int, size: int) -> tuple[dict[str, str], int, int] | None:
    """Fields of the record at ``at``, where its block starts and where the next
    record does; None where no whole record stands."""
    head, step = b"", HEADER_STEP
    while (end := head.find(b"\r\n\r\n")) < 0:
        more = source.read_at(min(step, size - at - len(head)), at + len(head))
        if not more or not (head + more).startswith(MAGIC):
            return None
        head, step = head + more, 2 * step
    fields = dict(line.split(": ", 1) for line in head[len(MAGIC):end].decode("utf-8", "replace")
                  .split("\r\n") if ": " in line)
    length = fields.get("Content-Length", "")
    after = at + end + 4 + int(length) + 4 if length.isascii() and length.isdigit() else size + 1
    return (fields, at + end + 4, after) if after <= size else None


def _revisits(pages: DataFrame) -> DataFrame:
    """page_id, digest and refers_to of pages whose payload has a smaller page_id."""
    marks = pages.select("page_id", F.sha2("html", 256).alias("digest"),
                         F.octet_length("html").alias("n")).where(f"n >= {LEAST_SHARED}")
    first = (marks.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
             .where("copies > 1").drop("copies"))
    return marks.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives; returns path and size
    of each."""
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))

    def shrink(batches):                    # pages travel compressed to their archive
        for batch in batches:
            bodies = [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1),
                 pa.array([hashlib.sha256(b).hexdigest() for b in bodies], pa.string()),
                 pa.array([zlib.compress(b, 6) for b in bodies], pa.binary())],
                ["page_id", "url", "digest", "body"])

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc", 0
        with store.open_output_stream(f"{root}/{name}") as stream:
            for batch in batches:
                for i in range(batch.num_rows):
                    page = batch.slice(i, 1).to_pylist()[0]
                    size += stream.write(record(page, zlib.decompress(page["body"]), date))
        yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "size": size}])

    packed = pages.mapInArrow(shrink, "page_id long, url string, digest string, body binary")
    return stored(packed.join(_revisits(pages), ["page_id", "digest"], "left")
                  .mapInArrow(write, "path string, size long").where("size > 0"), "archives")


def _candidates(batches):
    """Every place in a range that looks like a record, and where the chain of
    records that starts there leaves the range."""
    for batch in batches:
        for part in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(part["path"])
            start, end, size = part["start"], min(part["end"], part["size"]), part["size"]
            with store.open_input_file(path) as source:
                data = source.read_at(min(end + len(MAGIC) - 1, size) - start, start)
                places = [start + m.start() for m in re.finditer(re.escape(MAGIC), data)]
                leaves: dict[int, int] = {}
                for at in reversed(places):
                    if found := read_head(source, at, size):
                        leaves[at] = leaves.get(found[2], found[2]) if found[2] < end else found[2]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part["path"]] * len(leaves), pa.string()),
                 pa.array(leaves.keys(), pa.int64()), pa.array(leaves.values(), pa.int64())],
                ["path", "at", "next"])


def _entries(jumps: DataFrame, archives: DataFrame) -> DataFrame:
    """The first true record of each range: what the start of a file reaches by
    jumps whose length doubles every time."""
    reached, n = archives.select("path", F.lit(0).cast("long").alias("at")), 0
    while True:
        onward = reached.join(jumps, ["path", "at"]).select("path", F.col("next").alias("at"))
        reached = stored(reached.union(onward).distinct(), "warc-entries")
        if (now := reached.count()) == n:
            return reached
        n = now
        further = jumps.select("path", F.col("at").alias("first"), F.col("next").alias("at"))
        jumps = stored(further.join(jumps, ["path", "at"], "left").select(
            "path", F.col("first").alias("at"), F.coalesce("next", "at").alias("next")), "warc-jumps")


def _records(batches):
    """Records from each entry to the end of its range."""
    for batch in batches:
        for part in batch.to_pylist():
            store, path = fs.FileSystem.from_uri(part["path"])
            at, end, rows = part["at"], part["end"], []
            with store.open_input_file(path) as source:
                while at < min(end, part["size"]):
                    found = read_head(source, at, part["size"])
                    if found is None:
                        raise ValueError(f"{part['path']}: no record at {at}")
                    fields, start, at = found
                    block = source.read_at(at - 4 - start, start)
                    payload = block[block.index(b"\r\n\r\n") + 4:]
                    revisit = fields["WARC-Type"] == "revisit"
                    rows.append({
                        "page_id": int(key) if (key := fields["WARC-Record-ID"][10:-1]) else None,
                        "payload_bytes": int(fields["Payload-Length"]) if revisit else len(payload),
                        "payload_digest": fields["WARC-Payload-Digest"][7:] if revisit
                        else hashlib.sha256(payload).hexdigest(),
                        "record_type": fields["WARC-Type"],
                        "refers_to": int(fields["WARC-Refers-To"][10:-1]) if revisit else None,
                        "url": fields.get("WARC-Target-URI")})
            yield pa.RecordBatch.from_pylist(rows, schema=RECORD)


RECORD = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()),
                    ("payload_digest", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64()), ("url", pa.string())])


def read_archives(archives: DataFrame, range_bytes: int = RANGE) -> DataFrame:
    """All records of the archives (path, size), read range by range."""
    ranges = archives.select("path", "size", F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))).alias("start")
    ).withColumn("end", F.col("start") + range_bytes)
    n = max(1, ranges.count())
    jumps = stored(ranges.repartition(n, "path", "start").mapInArrow(
        _candidates, "path string, at long, next long"), "warc-jumps")
    entries = _entries(jumps, archives).join(archives, "path").where("at < size")
    entries = entries.withColumn("end", F.expr(f"(at div {range_bytes} + 1) * {range_bytes}"))
    return entries.repartition(n, "path", "at").mapInArrow(
        _records, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                  "refers_to long, url string")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page written to an archive and read back from it."""
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return read_archives(write_archives(pages, work_dir(spark, "warc")))
