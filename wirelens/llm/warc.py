"""WARC archives of web pages, and an audit that finds where two replicas differ.

The audit hashes each record, then the records of each range of offsets in
order, then runs of neighbouring ranges, up to one root per archive. Replicas
are compared from the roots down, and only branches that differ are followed.
"""

from __future__ import annotations

import contextlib
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.tables import by_bytes, map_batches, staged

#: Bytes of an archive under one leaf of its tree, and children of each node above.
LEAF_BYTES = 1 << 18
FANOUT = 16
#: How a gzip member begins, the zeros that may follow one, and packed bytes that are read at a time.
_MEMBER, _PADDING, _STEP = b"\x1f\x8b\x08", re.compile(rb"\0*"), 1 << 14


def write_warc(pages: DataFrame, path: str, date: str, records_per_file: int = 20_000) -> None:
    """Write ``page_id, url, html`` as WARC 1.1 ``resource`` records, in the order of the input.

    Each record is a gzip member of its own, so damage to one leaves the others
    readable. A null URL leaves out the target; null HTML is an empty block.
    ``date`` is the crawl's time, such as ``2025-03-01T00:00:00Z``.
    """
    body = F.coalesce("html", F.lit(""))
    target = F.coalesce(F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", ""), F.lit("\r\n")), F.lit(""))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")),
        F.lit(f">\r\nWARC-Date: {date}\r\n"), target, F.lit("Content-Type: text/html\r\nContent-Length: "),
        F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "record"):
            members = [_pack(record.as_buffer().to_pybytes()) for record in batch.column("record")]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    # The text writer ends each row with a separator; members end with a zero byte, which serves as one.
    members = map_batches(pages.select(record.alias("record")), pack, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(path, compression="none")


def _pack(record: bytes) -> bytes:
    """A record as a gzip member, without the zero byte at its end.

    The last byte is the highest of the record's size, so it is zero below
    16 MB. An empty member follows a record for which it isn't.
    """
    member = gzip.compress(record, 6, mtime=0)
    return (member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1]


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files, plain or gzipped: ``archive, offset, length, record_id, sha256`` (of the whole unpacked record).

    ``offset`` and ``length`` tell which bytes of the file hold the record; records
    that were packed together share them. ``archive`` is the file's name without
    the run id that Spark puts into it, so replicas written by separate runs pair
    up. One task reads a whole file, so files should stay within about a gigabyte.
    Bytes that are no record, such as a damaged header, become one record without
    an id that reaches to the next header. So does a gzip member that can't be
    unpacked, with the hash of its stored bytes.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    files = files.where(~F.regexp_extract("path", "([^/]*)$", 1).startswith("_"))
    name = F.regexp_replace(F.regexp_extract("path", "([^/]*)$", 1), "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, content in zip(batch.column("archive"), batch.column("content"), strict=True):
                rows = [(archive.as_py(), *r) for r in stored_records(content.as_buffer().to_pybytes())]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("record_id", pa.string()), ("sha256", pa.string())])
    return map_batches(files.select(name.alias("archive"), "content"), records, "archive string, offset bigint, length bigint, record_id string, sha256 string")


def stored_records(data: bytes) -> Iterator[tuple[int, int, str | None, str]]:
    """``offset, length, record id, sha256`` of each record of a file, plain or gzipped."""
    if data.startswith(b"WARC/") or (data[:2] != _MEMBER[:2] and _next_member(data, 0) == len(data)):
        yield from parse_records(data)
        return
    begin, end, held = 0, 0, []  # members that hold a record together, or several
    for first, last, content in _members(data):
        if held and (content is None or content.startswith(b"WARC/")):
            yield from ((begin, end - begin, *r[2:]) for r in parse_records(b"".join(held)))
            held = []
        if content is None:
            yield first, last - first, None, hashlib.sha256(data[first:last]).hexdigest()
        elif content:
            begin = begin if held else first
            end = last
            held.append(content)
    yield from ((begin, end - begin, *r[2:]) for r in parse_records(b"".join(held)))


def _members(data: bytes) -> Iterator[tuple[int, int, bytes | None]]:
    """``first, end, content`` of each gzip member; a damaged one has no content and reaches to the next."""
    view, at = memoryview(data), 0
    while (at := _PADDING.match(data, at).end()) < len(data):
        member, parts, end = zlib.decompressobj(31), [], at
        try:
            while not member.eof and end < len(data):
                parts.append(member.decompress(view[end : end + _STEP]))
                end = min(end + _STEP, len(data))
        except zlib.error:
            pass
        if member.eof:
            end -= len(member.unused_data)
            yield at, end, b"".join(parts)
        else:
            end = _next_member(data, at + 1)
            yield at, end, None
        at = end


def _next_member(data: bytes, at: int) -> int:
    """Where the next gzip member that begins with a record's header starts, or the end of the data."""
    while (at := data.find(_MEMBER, at)) >= 0:
        with contextlib.suppress(zlib.error):
            if zlib.decompressobj(31).decompress(data[at : at + _STEP], 5) == b"WARC/":
                return at
        at += 1
    return len(data)


def parse_records(data: bytes) -> Iterator[tuple[int, int, str | None, str]]:
    """``offset, length, record id, sha256`` of each record of an archive."""
    at = 0
    while at < len(data):
        head_end = data.find(b"\r\n\r\n", at)
        head = data[at:head_end].decode("utf-8", "replace").split("\r\n") if head_end > 0 else [""]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head[1:])}
        size = fields.get("content-length", "")
        if head[0].startswith("WARC/") and size.isdecimal():
            end = min(len(data), head_end + 4 + int(size) + 4)
        else:
            end = data.find(b"\r\n\r\nWARC/", at)
            end = end + 4 if end >= 0 else len(data)
            fields = {}
        yield at, end - at, fields.get("warc-record-id"), hashlib.sha256(data[at:end]).hexdigest()
        at = end


def _node(order: str) -> Column:
    """Digest of child digests in order. A range of offsets bounds how many there are."""
    entries = F.array_sort(F.collect_list(F.struct(order, "sha256")))
    return F.sha2(F.concat_ws("|", F.transform(entries, lambda e: F.concat_ws(":", e[order].cast("string"), e["sha256"]))), 256).alias("sha256")


def _levels(records: DataFrame, height: int) -> list[DataFrame]:
    """Nodes of each level: ``archive, node, sha256``, leaves first."""
    levels = [staged(records.groupBy("archive", F.floor(F.col("offset") / LEAF_BYTES).alias("node")).agg(_node("offset")), "merkle_leaves")]
    for _ in range(height):
        up = levels[-1].withColumn("parent", F.floor(F.col("node") / FANOUT))
        levels.append(up.groupBy("archive", "parent").agg(_node("node")).withColumnRenamed("parent", "node"))
    return levels


def audit_replicas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Records in which two replicas differ, found from their roots down.

    Both inputs are records as :func:`read_warc` gives them. Returns ``archive,
    offset, left_id, right_id, left_sha256, right_sha256, status``, with one row
    for each record without an equal one in the other replica's archive, wherever
    it lies there: status ``changed``, ``only_left`` or ``only_right``. Changed
    records have the same id or, if one is unreadable or replaced, the same
    offset. ``offset`` is the left one where there is one. Equal replicas give no
    rows.
    """
    left, right = staged(left, "warc_records"), staged(right, "warc_records")
    size = left.select("offset").unionByName(right.select("offset")).agg(F.max("offset")).first()[0] or 0
    height, nodes = 0, size // LEAF_BYTES + 1
    while nodes > 1:
        height, nodes = height + 1, -(-nodes // FANOUT)
    differing = None
    for a, b in reversed(list(zip(_levels(left, height), _levels(right, height), strict=True))):
        if differing is not None:
            parents = differing.select("archive", F.col("node").alias("_parent"))
            below = lambda side: side.withColumn("_parent", F.floor(F.col("node") / FANOUT)).join(parents, ["archive", "_parent"], "left_semi")
            a, b = below(a), below(b)
        pairs = a.select("archive", "node", F.col("sha256").alias("_a")).join(
            b.select("archive", "node", F.col("sha256").alias("_b")), ["archive", "node"], "full"
        )
        differing = pairs.where(~F.col("_a").eqNullSafe(F.col("_b"))).select("archive", "node")

    def suspect(side: DataFrame, name: str) -> DataFrame:
        of = side.withColumn("node", F.floor(F.col("offset") / LEAF_BYTES)).join(differing, ["archive", "node"], "left_semi")
        return of.select("archive", F.struct("offset", "record_id", "sha256").alias(name))

    found = suspect(left, "left").unionByName(suspect(right, "right"), allowMissingColumns=True)
    either = lambda field: F.coalesce(f"left.{field}", f"right.{field}")
    apart = F.col("left").isNull() | F.col("right").isNull()
    # Equal records cancel out, those in the same place first. One that lacks a record before it has moved.
    found = _paired(found, either("record_id"), either("sha256"), either("offset")).where(apart)
    found = _paired(found, either("record_id"), either("sha256")).where(apart)
    # The others pair up by id, or else by place, as damage may have hit the id.
    unnamed = F.when(either("record_id").isNull(), F.struct("left", "right"))
    found = _paired(found, either("record_id"), unnamed)
    found = _paired(found, F.when(apart, either("offset")), F.when(~apart, F.struct("left", "right")))
    status = F.when(F.col("left").isNull(), "only_right").when(F.col("right").isNull(), "only_left").otherwise("changed")
    return found.select(
        "archive", either("offset").alias("offset"), F.col("left.record_id").alias("left_id"), F.col("right.record_id").alias("right_id"),
        F.col("left.sha256").alias("left_sha256"), F.col("right.sha256").alias("right_sha256"), status.alias("status"),
    )


def _paired(found: DataFrame, *keys: Column) -> DataFrame:
    """Pair the ``left`` and ``right`` records of an archive that have equal keys, in their order; the rest stay single."""
    sides = found.groupBy("archive", *(key.alias(f"key{i}") for i, key in enumerate(keys))).agg(
        F.array_sort(F.collect_list("left")).alias("left"), F.array_sort(F.collect_list("right")).alias("right")
    )
    return sides.select("archive", F.explode(F.arrays_zip("left", "right")).alias("pair")).select("archive", "pair.left", "pair.right")
