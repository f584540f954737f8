"""Removal of word passages that documents with smaller ids already hold.

Compressed full-text indexes find the passages: the words of a shard are kept
as their Burrows-Wheeler transform in a wavelet matrix, and every document's
windows are searched in it backwards, one word at a time.

A shard holds what may match, and nothing else. A window is known by its
anchor, the 5-word phrase in it with the smallest hash. Consecutive windows
with one anchor form a stretch, and equal windows have equal anchors, so
stretches are dealt to shards by anchor. Anchors of a single document are
dropped before, and equal stretches are indexed and searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.tables import by_bytes, documents, map_batches, staged

WINDOW = 13
ANCHOR = 5
#: Different stretches of one anchor that go to a shard together. Those of anchors with more are cut into single windows.
CROWDED = 20_000
#: Stretches in a shard, about.
SHARD = 40_000
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_M1), -1, 1 << 64))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _M2
    return h ^ (h >> np.uint64(29))


def stretches(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of documents that follow each other in ``codes``, their words' hashes.

    ``sizes`` are the documents' words. Returns ``document, first window, windows,
    anchor hash, content hash`` of each stretch, in order.
    """
    ends = np.cumsum(sizes)
    of = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.flatnonzero(np.arange(len(codes)) + WINDOW <= ends[of])
    if not len(starts):
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    phrases = np.zeros(len(codes) - ANCHOR + 1, np.uint64)
    for k in range(ANCHOR):
        phrases = (phrases ^ codes[k : k + len(phrases)]) * _M1
        phrases ^= phrases >> np.uint64(32)
    least, at = phrases[starts], starts.copy()
    for k in range(1, WINDOW - ANCHOR + 1):  # of equal phrases, the leftmost is the anchor
        other = phrases[starts + k]
        lower = other < least
        least = np.where(lower, other, least)
        at[lower] = starts[lower] + k
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(starts) != 1)]))
    first, n = starts[new], np.diff(np.append(new, len(starts)))
    # The hash of a run of words is a difference of running sums, moved to the front.
    with np.errstate(over="ignore"):
        power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(codes), _M1)]))
        back = np.cumprod(np.concatenate([[np.uint64(1)], np.full(len(codes), _INVERSE)]))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * power[:-1])])
        content = _mixed((sums[first + n + WINDOW - 1] - sums[first]) * back[first] + n.astype(np.uint64))
    doc = of[first]
    return doc, first - (ends - sizes)[doc], n, least[new], content


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of each text. ``lane`` is the anchor where it has yet to be seen whether others hold it.

    A batch tells of an anchor it meets often through the first and last of its
    stretches alone; the others surely have company, and are spread out.
    """
    for batch in by_bytes(batches):
        words = [text.as_buffer().to_pybytes().split() for text in batch.column("text")]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, int(sizes.sum()))
        doc, first, n, anchor, content = stretches(codes, sizes)
        if not len(doc):
            continue
        order = np.argsort(anchor, kind="stable")
        edge = anchor[order][1:] != anchor[order][:-1]
        inner = np.zeros(len(doc), bool)
        inner[order] = ~(np.append(True, edge) | np.append(edge, True))
        lane = np.where(inner, _mixed(content + doc.astype(np.uint64)), anchor)
        place = (batch.column("tag").to_numpy()[doc] << 32) | first
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (lane.view(np.int64), anchor.view(np.int64), content.view(np.int64), batch.column("id").to_numpy()[doc], place, n.astype(np.int32))],
            ["lane", "anchor", "content", "id", "place", "n"],
        )


def _with_company(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stretches that come ordered by lane, those whose anchor occurs more than once."""
    held, joined = None, False  # the last row, and whether it shares its lane with the row before
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
        lane = rows.column("lane").to_numpy()
        same = lane[1:] == lane[:-1]
        keep = np.concatenate([[joined], same]) | np.append(same, False) | (lane != rows.column("anchor").to_numpy())
        yield rows.slice(0, len(keep) - 1).filter(pa.array(keep[:-1])).select(["anchor", "content", "id", "place", "n"])
        held, joined = rows.slice(len(keep) - 1), bool(keep[-1])
    if joined:
        yield held.select(["anchor", "content", "id", "place", "n"])


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the stretches that a document is the first to hold."""
    for batch in by_bytes(batches):
        rows = []
        for doc, text, held in zip(batch.column("id").to_pylist(), batch.column("text"), batch.column("held").to_pylist(), strict=True):
            words = text.as_buffer().to_pybytes().split()
            for s in held:
                first = s["place"] & (1 << 32) - 1
                rows.append((s["anchor"], s["content"], doc, s["last_id"], s["crowded"], b" ".join(words[first : first + s["n"] + WINDOW - 1])))
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["anchor", "content", "id", "last_id", "crowded", "words"]
            )


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of a stretch, with the hash of its words as ``window``."""
    for batch in batches:
        rows = []
        for anchor, content, doc, last, raw in zip(*(batch.column(c).to_pylist() for c in ("anchor", "content", "id", "last_id", "words")), strict=True):
            words = raw.split(b" ")
            for at in range(len(words) - WINDOW + 1):
                part = b" ".join(words[at : at + WINDOW])
                rows.append((anchor, content, doc, last, at, xxhash.xxh3_64_intdigest(part) - (1 << 63), part))
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["anchor", "content", "id", "last_id", "at", "window", "words"]
            )


class WordIndex:
    """Full-text index of a sequence of small integers; ``depth`` is the longest pattern that it can find.

    Rows are the suffixes in the order of their first ``depth`` symbols. The
    symbol before each row is stored in a wavelet matrix: for each bit, packed
    words and the number of ones before each. A table gives the rows of the
    first ``SEED`` symbols of a search at once.
    """

    SEED = 4

    def __init__(self, text: np.ndarray, depth: int):
        rank, width = text.astype(np.int64), 1
        while width < depth:
            after = np.concatenate([rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64)])
            rank = np.unique(rank * (int(rank.max(initial=0)) + 2) + after, return_inverse=True)[1]
            width *= 2
            if width == self.SEED:
                self.seed, self.seed_rows = rank, np.concatenate([[0], np.cumsum(np.bincount(rank))])
        self.rows = np.argsort(rank, kind="stable")
        symbols = int(text.max(initial=0)) + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        before = text[self.rows - 1]
        for bit in reversed(range(symbols.bit_length())):
            ones = (before >> bit & 1).astype(bool)
            packed = np.zeros(len(ones) // 64 + 1, np.uint64)
            raw = np.packbits(ones, bitorder="little")
            packed.view(np.uint8)[: len(raw)] = raw
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.levels.append((bit, packed, counts, len(ones) - int(ones.sum())))
            before = np.concatenate([before[~ones], before[ones]])
        every = np.arange(symbols)
        self.base = self.first[:-1] - self._walk(every, np.zeros(symbols, np.int64))

    def _walk(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, packed, counts, zeros in self.levels:
            word = row >> 6
            ones = counts[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << (row & 63).astype(np.uint64)) - np.uint64(1)))
            row = np.where(symbol >> bit & 1, zeros + ones, row - ones)
        return row

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the rows that begin with ``symbol`` and go on like the rows before ``row`` end."""
        return self.base[symbol] + self._walk(symbol, row)

    def matches(self, text: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of a part of the indexed text.

        For each of ``ends``: how many symbols, ``longest`` at most, up to and with
        that one occur elsewhere too (fewer than ``SEED`` count as 0); and, where all
        of them do, the range of rows that begin with them.
        """
        length = np.zeros(len(ends), np.int64)
        seed = self.seed[ends - self.SEED + 1]
        low, high = self.seed_rows[seed], self.seed_rows[seed + 1]
        active = np.flatnonzero(high - low > 1)
        length[active] = self.SEED
        for back in range(self.SEED, longest):
            symbol = text[ends[active] - back]
            lower, upper = self.step(symbol, low[active]), self.step(symbol, high[active])
            more = upper - lower > 1
            active = active[more]
            low[active], high[active], length[active] = lower[more], upper[more], back + 1
        return length, low, high


def _search(table: pa.Table) -> pa.RecordBatch | None:
    """Index a shard's stretches, and search them for windows that a document with a smaller id holds.

    Returns runs of windows with the same smallest id, where that is below the
    last document of the stretch.
    """
    doc, last = table.column("id").to_numpy(), table.column("last_id").to_numpy()
    words = [raw.split(b" ") for raw in table.column("words").to_pylist()]
    known = {w: k for k, w in enumerate(set(chain.from_iterable(words)), 1)}
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    begins = np.cumsum(sizes + 1) - sizes
    text = np.zeros(int(sizes.sum()) + len(sizes) + 1, np.int64)  # zeros part the stretches
    within = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))
    text[within] = np.fromiter(map(known.__getitem__, chain.from_iterable(words)), np.int64, len(within))
    index = WordIndex(text, WINDOW)
    windows = sizes - WINDOW + 1
    of = np.repeat(np.arange(len(sizes)), windows)
    at = np.arange(len(of)) - np.repeat(np.cumsum(windows) - windows, windows)
    length, low, high = index.matches(text, begins[of] + at + WINDOW - 1, WINDOW)
    holder = doc[of]
    found = np.flatnonzero(length == WINDOW)
    if len(found):
        owner = np.zeros(len(text) + 1, np.int64)
        owner[within] = np.repeat(doc, sizes)
        ranges, which = np.unique(low[found], return_index=True)
        edges = np.stack([ranges, high[found][which]], 1).ravel()
        least = np.minimum.reduceat(np.append(owner[index.rows], 0), edges)[::2]
        holder[found] = least[np.searchsorted(ranges, low[found])]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(of) != 0) | (np.diff(holder) != 0)]))
    n = np.diff(np.append(new, len(of)))
    keep = holder[new] < last[of[new]]
    new, n = new[keep], n[keep]
    row = of[new]
    columns = [table.column("anchor").to_numpy()[row], table.column("content").to_numpy()[row], at[new].astype(np.int32), n.astype(np.int32), holder[new]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "content", "at", "n", "holder"])


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search stretches that come ordered by anchor, some whole anchors at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if sum(b.num_rows for b in held) >= SHARD:
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if cut:
                yield _search(table.slice(0, cut))
                held = table.slice(cut).to_batches()
    if held:
        yield _search(pa.Table.from_batches(held))


def _cut(raw: bytes, runs: list[dict]) -> tuple[int, bytes, list[dict]]:
    """Number of words, those that are left, and the merged removed runs."""
    words, merged = raw.split(), []
    for first, end in sorted((r["first"], r["first"] + r["n"] + WINDOW - 1) for r in runs):
        if merged and first <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"first": first, "end": end})
    left, at = [], 0
    for s in merged:
        left += words[at : s["first"]]
        at = s["end"]
    return len(words), b" ".join(left + words[at:]), merged


def remove_shared_passages(texts: DataFrame) -> DataFrame:
    """Remove every word covered by 13 consecutive words that a document with a smaller id holds too.

    ``texts`` has ``doc_id`` (an integer) and ``text``; other columns are ignored.
    Words are runs of anything but ASCII white space, and are compared unchanged.
    Windows are judged on the given texts, not on what is left of them. Returns
    ``doc_id, n_words, kept, spans``: the words that are left, joined by single
    spaces, and the removed runs as ``first, end`` word positions.

    A null text has no words, a null id counts as the smallest. Rows that repeat an
    id don't remove each other. An empty table gives an empty result.
    """
    rows = texts.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("id"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("tag", F.crc32("text") % (1 << 30))
    found = map_batches(rows.select("id", "tag", "text"), _find_stretches, "lane bigint, anchor bigint, content bigint, id bigint, place bigint, n int")
    shared = staged(
        map_batches(found.repartition("lane").sortWithinPartitions("lane"), _with_company, "anchor bigint, content bigint, id bigint, place bigint, n int"),
        "shared_stretches",
    )

    # The first document with a stretch gives its words to the index.
    contents = shared.groupBy("anchor", "content").agg(F.min(F.struct("id", "place", "n")).alias("head"), F.max("id").alias("last_id"))
    contents = staged(contents, "distinct_stretches")
    crowds = contents.groupBy("anchor").agg(F.count("*").alias("contents"), F.min("head.id").alias("low"), F.max("last_id").alias("high"))
    crowds = crowds.where("low < high").select("anchor", (F.col("contents") > CROWDED).alias("crowded"))
    held = contents.join(crowds, "anchor").groupBy(F.col("head.id").alias("id"), F.shiftright("head.place", 32).alias("tag")).agg(
        F.collect_list(F.struct("anchor", "content", "head.place", "head.n", "last_id", "crowded")).alias("held")
    )
    indexed = staged(
        map_batches(rows.select("id", "tag", "text").join(held, ["id", "tag"]), _cut_words, "anchor bigint, content bigint, id bigint, last_id bigint, crowded boolean, words binary"),
        "stretch_words",
    )
    search = lambda stretches: map_batches(
        stretches.select("anchor", "content", "id", "last_id", "words").repartition("anchor").sortWithinPartitions("anchor"),
        _search_shards, "anchor bigint, content bigint, at int, n int, holder bigint",
    )
    answers = search(indexed.where("not crowded"))
    many = indexed.where("crowded")
    if not many.isEmpty():
        windows = staged(map_batches(many, _single_windows, "anchor bigint, content bigint, id bigint, last_id bigint, at int, window bigint, words binary"), "single_windows")
        distinct = windows.groupBy("window").agg(F.min("id").alias("id"), F.max("last_id").alias("last_id"), F.first("words").alias("words"))
        alone = search(distinct.select(F.col("window").alias("anchor"), F.col("window").alias("content"), "id", "last_id", "words"))
        alone = alone.select(F.col("anchor").alias("window"), "holder")
        answers = answers.unionByName(windows.join(alone, "window").select("anchor", "content", "at", F.lit(1).alias("n"), "holder"))
    # Stored, so that the join can deal a stretch with very many copies to several tasks.
    answers = staged(answers.groupBy("anchor", "content").agg(F.collect_list(F.struct("at", "n", "holder")).alias("answers")), "shared_windows")

    hit = shared.join(answers, ["anchor", "content"]).select("id", "place", F.explode("answers").alias("a")).where("a.holder < id")
    runs = hit.groupBy("id", F.shiftright("place", 32).alias("tag")).agg(
        F.collect_list(F.struct((F.col("place").bitwiseAND((1 << 32) - 1) + F.col("a.at")).alias("first"), F.col("a.n").alias("n"))).alias("runs")
    )
    marked = rows.join(runs, ["id", "tag"], "left").select("doc_id", "text", F.coalesce("runs", F.expr("array()").cast("array<struct<first:bigint,n:int>>")).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        for batch in by_bytes(batches):
            raw = [text.as_buffer().to_pybytes() for text in batch.column("text")]
            n, kept, removed = zip(*map(_cut, raw, batch.column("runs").to_pylist()), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(removed, spans)], ["doc_id", "n_words", "kept", "spans"]
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(marked, remove, f"doc_id {kind}, n_words bigint, kept string, spans array<struct<first:bigint,end:bigint>>")


def shared_passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing shared passages leaves of every document: its words, the removed ones and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["first"])
    return remove_shared_passages(documents(spark, tables_dir)).select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
