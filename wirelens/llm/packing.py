"""Packing documents into training sequences of a fixed length.

Planning needs only how many pieces there are of each length: best-fit
decreasing runs over that histogram, so its cost depends on the sequence
length and not on the number of documents. Each piece then finds its planned
place through its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.llm.segments import WORD_BATCH_BYTES, id_coder
from wirelens.llm.tables import by_bytes, documents, map_batches, staged

#: Parts into which the pieces of one length are dealt while they are ranked.
RANK_PARTS = 1024


class Slots(NamedTuple):
    """Places for the pieces of one length with ranks from ``rank`` on.

    ``per`` consecutive ranks share a sequence, from ``offset`` on; the first
    of them goes to ``sequence``.
    """

    length: int
    rank: int
    per: int
    sequence: int
    offset: int


def plan_slots(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit decreasing over a histogram ``length -> number of pieces``.

    Sequences with the same free room are kept as runs of consecutive numbers,
    so a whole run is filled in one step.
    """
    plan: list[Slots] = []
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # room -> [(first sequence, how many)]
    opened = 0
    for length in sorted(counts, reverse=True):
        left, rank, room = counts[length], 0, length
        while left:
            while room <= capacity and not free[room]:
                room += 1
            if room > capacity:  # nothing fits: open just enough new sequences
                per = capacity // length
                room, need = capacity, -(-left // per)
                free[capacity].append((opened, need))
                opened += need
            first, have = free[room].pop()
            per = room // length
            plan.append(Slots(length, rank, per, first, capacity - room))
            full, rest = divmod(min(left, have * per), per)
            if full:
                free[room - per * length].append((first, full))
            if rest:
                free[room - rest * length].append((first + full, 1))
            used = full + bool(rest)
            if used < have:
                free[room].append((first + used, have - used))
            rank += full * per + rest
            left -= full * per + rest
    return plan


def token_pieces(texts: DataFrame, tokenizer_path: str, capacity: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's ids, cut into pieces of at most ``capacity``.

    A document's ids end with ``end_id``. Only documents over ``capacity`` are
    cut, and only their first piece may be shorter. ``with_ids`` adds the ids
    themselves as little-endian unsigned 32-bit bytes.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = id_coder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in by_bytes(batches, limit=WORD_BATCH_BYTES):
            rows: list[tuple] = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), coder.joined(batch.column("text")), strict=True):
                ids += end
                n = len(ids) // 4
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n], strict=True)):
                    part = ids[4 * a : 4 * b]
                    rows.append((doc, piece, a, b - a, zlib.crc32(part), part))
            columns = list(zip(*rows, strict=True))[: 5 + with_ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    rows = texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    arrow_id = pa.string() if kind == "string" else pa.int32() if kind == "int" else pa.int64()
    schema = pa.schema([("doc_id", arrow_id), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * with_ids)
    return map_batches(rows, cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * with_ids)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a stored table of pieces with their ``length`` (1 to ``capacity``).

    The pieces of a sequence lie one after the other from offset 0. ``pieces``
    is read twice, so it should be a written table. An empty table stays empty.
    """
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS))
    dealt = pieces.withColumn("_part", part)
    counts = dealt.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_slots(histogram, capacity)
    # Ranks are running counts over (length, part), so a very common length is ranked in many tasks.
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_part").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(bases, ["length", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_base")).select(*pieces.columns, "_rank")

    # The plan has a few rows for each length up to the capacity, whatever the number of documents.
    names = pieces.columns
    slots = np.array(sorted(plan), dtype=np.int64).reshape(-1, 5)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = np.searchsorted(slots[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            row = np.empty(len(rank), np.int64)
            for n in np.unique(length):
                a, b = lengths[n], lengths[n + 1]
                of = length == n
                row[of] = a + np.searchsorted(slots[a:b, 1], rank[of], side="right") - 1
            _, first, per, sequence, offset = slots[row].T
            turn, place_in = np.divmod(rank - first, per)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequence + turn), pa.array(offset + place_in * length)],
                [*names, "sequence_id", "offset"],
            )

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return map_batches(ranked, place, f"{fields}, sequence_id bigint, offset bigint")


def pack_documents(texts: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset`` (and ``ids`` if asked for). A null or empty text is
    its end id alone. Repeated rows are packed like any others.
    """
    return pack(staged(token_pieces(texts, tokenizer_path, capacity, end_id, with_ids), "token_pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place in sequences of at most 2048 byte-level BPE tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"))
