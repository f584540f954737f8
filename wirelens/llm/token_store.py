"""Token ids of a corpus in a compact binary table.

The table holds one row per block of consecutive documents: the ids of all of
them in one little-endian array, and the ends of the documents in that array
as an Elias-Fano code. The code takes about ``2 + log2(ids per document)``
bits a document, and its select structure finds any document without
decoding the others. Blocks are ordered by document id: by ``part``, then
``block``.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.llm.segments import WORD_BATCH_BYTES, id_coder
from wirelens.llm.tables import WIDE_ROWS, by_bytes, documents, map_batches
from wirelens.operators.joins import join_lookup
from wirelens.session import job_dir

#: One bits of the upper half between two stored positions.
SAMPLE = 256
BLOCK_SCHEMA = (
    "part int, block int, first_id bigint, n_ids bigint, id_bytes int, ids binary,"
    " doc_ids array<bigint>, low_bits int, low binary, high binary, samples binary"
)


class EliasFano(NamedTuple):
    """A non-decreasing sequence of integers in near-minimal space.

    Each value's ``low_bits`` lowest bits are packed in ``low``. Its higher
    part ``h`` is a one bit at position ``h + index`` of ``high``; ``samples``
    holds the position of every 256th one bit.
    """

    low_bits: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        low_bits = max(0, int(values[-1]) // n).bit_length() - 1 if n and values[-1] >= n else 0
        low = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(low_bits, pack(low), pack(high), ones[::SAMPLE].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The value at index ``i``."""
        at = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE])
        rest = i % SAMPLE
        byte = at // 8
        # The sampled one bit and those after it, read a stretch at a time.
        skip, width = at % 8, 64
        while True:
            bits = np.unpackbits(np.frombuffer(self.high[byte : byte + width], np.uint8), bitorder="little")
            ones = np.flatnonzero(bits[skip:])
            if len(ones) > rest:
                break
            width *= 2
        value = at + int(ones[rest]) - i
        for k in range(self.low_bits):
            bit = i * self.low_bits + k
            value = value if k else value << self.low_bits
            value |= (self.low[bit // 8] >> bit % 8 & 1) << k
        return value

    def values(self, n: int) -> np.ndarray:
        """All ``n`` values."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        low = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little")[: n * self.low_bits]
        weights = 1 << np.arange(self.low_bits, dtype=np.int64)
        return ((ones - np.arange(n)) << self.low_bits) + low.reshape(n, self.low_bits).astype(np.int64) @ weights


def write_token_blocks(texts: DataFrame, path: str, tokenizer_path: str, end_id: int, block_ids: int = 1 << 20) -> None:
    """Tokenize every whole text and write the blocks to ``path``, in ascending order of ``doc_id``.

    ``texts`` has ``doc_id`` (an integer) and ``text``; other columns are
    ignored. Each document ends with ``end_id``; a null text is that id alone.
    Rows with equal ids all stay, next to each other; null ids come first. A
    block closes at ``block_ids`` ids, and never inside a document. Ids take
    two bytes where they all fit, else four.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part = id_coder(tokenizer_path), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        docs, held, size, block, first = [], [], 0, 0, 0

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            width = 2 if ids.max() < 1 << 16 else 4
            code = EliasFano.encode(np.cumsum([len(x) // 4 for x in held]))
            row = [part, block, first, len(ids), width, ids.astype(f"<u{width}").tobytes(), docs, *code]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema, strict=True)], schema=schema)

        for batch in by_bytes(batches, limit=WORD_BATCH_BYTES):
            for doc, ids in zip(batch.column("doc_id").to_pylist(), coder.joined(batch.column("text")), strict=True):
                docs.append(doc)
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= block_ids:
                    yield close()
                    first += size
                    docs, held, size, block = [], [], 0, block + 1
        if docs:
            yield close()

    arrow = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    schema = pa.schema([(name, arrow[kind]) for name, kind in map(str.split, BLOCK_SCHEMA.split(","))])
    rows = texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, blocks, BLOCK_SCHEMA).write.option("parquet.block.row.count.limit", WIDE_ROWS).parquet(path)


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks, with the number of ids in the parts before theirs as ``_before``."""
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per written part: their running total is short.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    parts = parts.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return join_lookup(stored, parts, "part")


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: each document's ids, and how many ids of the corpus come before them.

    ``ids`` are little-endian unsigned 32-bit bytes, end id included.
    """

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = np.frombuffer(b["ids"], f"<u{b['id_bytes']}").astype("<u4")
                ends = EliasFano(b["low_bits"], b["low"], b["high"], b["samples"]).values(len(b["doc_ids"]))
                starts = np.concatenate([[0], ends[:-1]])
                parts_of = [ids[i:j].tobytes() for i, j in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["doc_ids"], pa.int64()), pa.array(starts + b["first_id"] + b["_before"]), pa.array(parts_of, pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    return map_batches(_placed_blocks(spark, path), texts, "doc_id bigint, start bigint, ids binary")


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The rows of :func:`read_token_blocks` for some documents, without decoding the others."""
    wanted = sorted(set(doc_ids))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                b = {name: batch.column(name)[row] for name in batch.schema.names}
                ends = EliasFano(*(b[name].as_py() for name in EliasFano._fields))
                width, stored = b["id_bytes"].as_py(), b["ids"].as_buffer()
                before, rows = b["first_id"].as_py() + b["_before"].as_py(), []
                for i in np.flatnonzero(pc.is_in(b["doc_ids"].values, pa.array(wanted, pa.int64())).to_numpy(zero_copy_only=False)).tolist():
                    start, end = ends.select(i - 1) if i else 0, ends.select(i)
                    ids = np.frombuffer(stored, f"<u{width}", end - start, start * width)
                    rows.append((b["doc_ids"][i].as_py(), start + before, ids.astype("<u4").tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["doc_id", "start", "ids"])

    blocks = _placed_blocks(spark, path).where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted)).cast("array<bigint>")))
    return map_batches(blocks, find, "doc_id bigint, start bigint, ids binary")


def stored_token_digests(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus as token blocks, and check them: every document's place, length and CRC-32 as read back."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = job_dir(spark, "token_blocks", fresh=True)
    write_token_blocks(documents(spark, tables_dir), path, os.path.join(folder, "byte_bpe_50k.json"), end_id=2)
    return read_token_blocks(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
