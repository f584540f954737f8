"""Exact removal of byte strings that occur earlier in the corpus.

Every window of 100 bytes is compared with all others, across documents,
without sorting a suffix for each byte of the corpus:

1. A window is known by its anchor, the 24-byte string in it with the smallest
   hash. Consecutive windows with one anchor form a stretch. Equal windows
   have equal anchors, so only stretches that share an anchor can match.
2. Equal stretches are collapsed to the first one; the others repeat it.
3. The different stretches of an anchor are brought together and their windows
   are sorted as suffixes: by multikey sorting to a shallow depth, and from
   there, where long common prefixes remain, by blind tries.

A common phrase in ever new surroundings gives its anchor any number of
different stretches. These are first cut into shorter ones, which only match
where more bytes around the anchor agree as well; in the end, single windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from wirelens.llm.tables import by_bytes, documents, map_batches, staged

WINDOW = 100
ANCHOR = 24
SHALLOW = 16
#: Bytes of one document that are hashed at a time; positions take 24 bits there.
CHUNK = 1 << 23
#: Stretches that a task compares at a time. The stretches of an anchor with more are cut.
STRETCHES = 20_000
#: Windows in a stretch after each cut, at most.
CUTS = (39, 10, 1)
STRETCH_SCHEMA = "anchor bigint, id bigint, place bigint, n int, bytes binary"
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on, built from those of 8 bytes."""
    h = data.astype(np.uint64) + np.uint64(1)
    for size in (1, 2, 4):
        h = h[:-size] * _M1 + h[size:]
        h ^= h >> np.uint64(29)
    h = (h[:-16] * _M1 + h[8:-8]) * _M2 + h[16:]
    h ^= h >> np.uint64(31)
    return h * _M1


def stretches(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``anchor hash, first window, number of windows`` of the stretches of a text, in order."""
    span = WINDOW - ANCHOR + 1
    for base in range(0, max(0, len(text) - WINDOW + 1), CHUNK):
        h = _hashes(np.frombuffer(text, np.uint8)[base : base + CHUNK + WINDOW - 1])
        low = np.uint64((1 << 24) - 1)
        least = (h & ~low) | np.arange(len(h), dtype=np.uint64)  # of equal hashes, the leftmost is the anchor
        size = 1
        while 2 * size <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < span:
            least = np.minimum(least[: size - span], least[span - size :])
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        yield h[(least[first] & low).astype(np.int64)], first + base, np.diff(np.append(first, len(least)))


def repeats_earlier(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows of ``data`` equal one that comes before them in ``starts``.

    The windows are sorted as suffixes cut at ``WINDOW`` bytes.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    words = np.zeros(len(data), np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k : k + len(data)]
    repeats = np.zeros(len(starts), bool)
    rows, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)

    def split(rows: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Order rows by keys; keep groups of two or more, with rows in their first order."""
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(order), bool)
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        number = np.cumsum(new)
        many = np.bincount(number, minlength=1)[number] > 1
        return rows[order][many], number[many]

    for depth in range(0, SHALLOW, 8):
        rows, group = split(rows, group, words[starts[rows] + depth])
    # Blind tries, a level of all of them at a time: a group's first suffix is its path, and
    # the others branch off where they leave it. Only the depth and the byte there count.
    while len(rows):
        head = np.flatnonzero(np.diff(group, prepend=-1))
        path = starts[rows[np.repeat(head, np.diff(np.append(head, len(rows))))]]
        own = starts[rows]
        common = np.full(len(rows), WINDOW)
        same = np.arange(len(rows))
        for depth in range(SHALLOW, WINDOW, 8):
            differ = words[own[same] + depth] ^ words[path[same] + depth]
            if depth + 8 > WINDOW:
                differ &= ~np.uint64((1 << 8 * (depth + 8 - WINDOW)) - 1)
            left = differ != 0
            zeros = sum((differ[left] < np.uint64(1 << b)).astype(np.int64) for b in range(8, 64, 8))
            common[same[left]] = depth + zeros
            same = same[~left]
            if not len(same):
                break
        equal = common == WINDOW
        equal[head] = False
        repeats[rows[equal]] = True
        rest = common < WINDOW
        branch = data[own[rest] + common[rest]]
        rows, group = split(rows[rest], group[rest], common[rest], branch)
    return repeats


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last index of each run of true flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _find_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches):
        out = []
        for doc, tag, text in zip(batch.column("id").to_pylist(), batch.column("tag").to_pylist(), batch.column("text"), strict=True):
            raw = text.as_buffer().to_pybytes()
            for anchor, first, n in stretches(raw):
                content = [xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(first.tolist(), (first + n + WINDOW - 1).tolist(), strict=True)]
                out.append((anchor, np.array(content, np.uint64), np.full(len(n), doc), np.full(len(n), tag), first, n))
        if out:
            anchor, content, doc, tag, first, n = (np.concatenate(c) for c in zip(*out, strict=True))
            place = (tag << 40) | first
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in (anchor.view(np.int64), content.view(np.int64), doc, place, n.astype(np.int32))],
                ["anchor", "content", "id", "place", "n"],
            )


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches):
        rows = []
        for doc, text, open_ in zip(batch.column("id").to_pylist(), batch.column("text"), batch.column("open").to_pylist(), strict=True):
            raw = text.as_buffer().to_pybytes()
            for s in open_:
                first = s["place"] & (1 << 40) - 1
                rows.append((s["anchor"], doc, s["place"], s["n"], raw[first : first + s["n"] + WINDOW - 1]))
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["anchor", "id", "place", "n", "bytes"]
            )


def _place_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``at``, where the anchor of a stretch lies in its bytes."""
    for batch in batches:
        at = [int(np.argmax(_hashes(np.frombuffer(raw, np.uint8)) == anchor)) for anchor, raw in zip(
            batch.column("anchor").to_numpy().view(np.uint64), batch.column("bytes").to_pylist(), strict=True
        )]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at, pa.int32())], [*batch.schema.names, "at"])


def shorter_stretches(anchor: int, place: int, n: int, raw: bytes, at: int, width: int) -> Iterator[tuple[int, int, int, int, bytes, int]]:
    """``anchor, content, place, n, bytes, at`` of the parts of a stretch, of at most ``width`` windows each.

    Equal windows have their anchor in the same place. Parts are cut by that
    place, so all windows of a part hold certain bytes around the anchor. These
    are the anchor of the part.
    """
    k = 0
    while k < n:
        low = (at - k) // width * width
        high = min(low + width - 1, WINDOW - ANCHOR)
        end = min(n, at - low + 1)
        part, held = raw[k : end + WINDOW - 1], raw[at - low : at - high + WINDOW]
        yield xxhash.xxh3_64_intdigest(held, (anchor + low) % (1 << 64)), xxhash.xxh3_64_intdigest(part), place + k, end - k, part, at - k
        k = end


def _shorten(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column(c).to_pylist() for c in ("id", "anchor", "place", "n", "bytes", "at")]
                rows = [(doc, *part) for doc, *stretch in zip(*columns, strict=True) for part in shorter_stretches(*stretch, width)]
                doc, anchor, content, place, n, part, at = zip(*rows, strict=True)
                signed = lambda hashes: pa.array(np.array(hashes, np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [signed(anchor), signed(content), pa.array(doc), pa.array(place), pa.array(n, pa.int32()), pa.array(part), pa.array(at, pa.int32())],
                    ["anchor", "content", "id", "place", "n", "bytes", "at"],
                )

    return shorten


def _judged(found: DataFrame) -> DataFrame:
    """Stretches that may repeat another. Those that equal an earlier one are marked ``repeats``; the others
    differ from some with their anchor, and are ``crowded`` if it has too many to be compared at a time."""
    same = W.partitionBy("anchor", "content").orderBy("id", "place")
    anchor = W.partitionBy("anchor")
    judged = found.withColumn("repeats", F.first(F.struct("id", "place")).over(same) != F.struct("id", "place"))
    judged = judged.withColumn("differs", F.min("content").over(anchor) != F.max("content").over(anchor))
    return judged.withColumn("crowded", F.count("*").over(anchor) > STRETCHES).where("repeats or differs")


def _compare_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated runs among stretches that come ordered by anchor and place."""

    def compare(table: pa.Table) -> pa.RecordBatch:
        n, doc, place = (table.column(c).to_numpy() for c in ("n", "id", "place"))
        data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
        base = np.cumsum(n + WINDOW - 1) - (n + WINDOW - 1)
        of = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
        repeats = repeats_earlier(data, base[of] + within)
        flags = np.zeros(len(of) + len(n), bool)  # a gap after each stretch ends its runs
        flags[np.arange(len(of)) + of] = repeats
        first, last = _runs(flags)
        row = np.searchsorted(np.cumsum(n + 1), first, side="right")
        start = place[row] + first - (np.cumsum(n + 1) - (n + 1))[row]
        return pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(start), pa.array((last - first).astype(np.int32))], ["id", "place", "n"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column("anchor").to_numpy()
        if size + batch.num_rows >= STRETCHES:
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if held and cut == 0 and held[-1].column("anchor")[-1].as_py() != anchors[0]:
                yield compare(pa.Table.from_batches(held))
                held, size = [], 0
            elif cut:
                yield compare(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.num_rows
    if held:
        yield compare(pa.Table.from_batches(held))


def _cut(raw: bytes, runs: list[dict], whole_characters: bool) -> tuple[bytes, list[dict]]:
    """What is left of a text without the repeated runs, and the merged runs."""
    merged: list[dict] = []
    for place, n in sorted((r["place"] & (1 << 40) - 1, r["n"]) for r in runs):
        end = place + n + WINDOW - 1
        if merged and place <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], end)
        else:
            merged.append({"first": place, "end": end})
    left = [raw[a:b] for a, b in zip([0, *(s["end"] for s in merged)], [*(s["first"] for s in merged), len(raw)], strict=True)]
    if whole_characters and merged:
        left = [part.decode("utf-8", "ignore").encode() for part in left]
    return b"".join(left), merged


def remove_repeats(texts: DataFrame, carry: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier in the corpus.

    ``texts`` has ``doc_id`` (an integer) and ``text``. Earlier means a smaller
    ``doc_id``, or an earlier byte of the same document. Returns ``doc_id,
    n_bytes, kept, spans, carried``: the UTF-8 length, the bytes that are left,
    the removed runs as ``first, end`` offsets, and a struct of the columns named
    in ``carry``. A cut may split a character; ``whole_characters`` drops what is
    left of it, so that ``kept`` is valid text. A null
    text counts as empty, a null id as the smallest. Rows that repeat an id and
    its text count as one document, so they don't remove each other.
    """
    rows = texts.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.struct("doc_id", *(c for c in carry if c != "doc_id")).alias("carried")
    ).select(
        "doc_id", "text", "carried", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("id"), (F.crc32("text") % 32768).alias("tag")
    )
    found = map_batches(rows.select("id", "tag", "text"), _find_stretches, "anchor bigint, content bigint, id bigint, place bigint, n int")
    judged = _judged(found)
    marks = staged(
        judged.groupBy("id", F.shiftright("place", 40).alias("tag")).agg(
            F.collect_list(F.when(F.col("repeats"), F.struct("place", "n"))).alias("runs"),
            F.collect_set(F.when(~F.col("repeats"), F.struct("anchor", "place", "n", "crowded"))).alias("open"),
        ),
        "repeated_stretches",
    )

    def cut(crowded: bool) -> DataFrame:
        some = marks.select("id", "tag", F.filter("open", lambda s: s["crowded"] == crowded).alias("open")).where(F.size("open") > 0)
        undecided = rows.join(some, ["id", "tag"]).dropDuplicates(["id", "tag"])
        return map_batches(undecided.select("id", "text", "open"), _cut_stretches, STRETCH_SCHEMA)

    few, repeated = cut(crowded=False), None
    if not marks.where(F.exists("open", lambda s: s["crowded"])).isEmpty():
        many = map_batches(cut(crowded=True), _place_anchors, f"{STRETCH_SCHEMA}, at int")
        for width in CUTS:
            parts = map_batches(many, _shorten(width), f"anchor bigint, content bigint, {STRETCH_SCHEMA.partition(', ')[2]}, at int")
            parts = staged(_judged(parts), "shorter_stretches")
            equal = parts.where("repeats").select("id", "place", "n")
            repeated = equal if repeated is None else repeated.unionByName(equal)
            # Single windows with one anchor are equal.
            many = parts.where("not repeats and crowded")
            few = few.unionByName(parts.where("not repeats" if width == 1 else "not repeats and not crowded").select(few.columns))
    compared = map_batches(
        few.repartition("anchor").sortWithinPartitions("anchor", "id", "place"), _compare_stretches, "id bigint, place bigint, n int"
    )
    compared = compared if repeated is None else compared.unionByName(repeated)
    more = compared.groupBy("id", F.shiftright("place", 40).alias("tag")).agg(F.collect_list(F.struct("place", "n")).alias("more"))
    empty = F.expr("array()").cast("array<struct<place:bigint,n:int>>")
    all_runs = F.concat(F.coalesce("runs", empty), F.coalesce("more", empty))
    marked = rows.join(marks.select("id", "tag", "runs"), ["id", "tag"], "left").join(more, ["id", "tag"], "left")
    marked = marked.select("carried", "text", all_runs.alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
        for batch in by_bytes(batches):
            raw = [text.as_buffer().to_pybytes() for text in batch.column("text")]
            kept, removed = zip(*map(_cut, raw, batch.column("runs").to_pylist(), [whole_characters] * len(raw)), strict=True)
            columns = [pa.array(map(len, raw), pa.int64()), pa.array(kept, pa.binary()), pa.array(removed, spans), batch.column("carried")]
            yield pa.RecordBatch.from_arrays(columns, ["n_bytes", "kept", "spans", "carried"])

    carried = rows.schema["carried"].dataType.simpleString()
    left = map_batches(marked, remove, f"n_bytes bigint, kept binary, spans array<struct<first:bigint,end:bigint>>, carried {carried}")
    return left.select("carried.doc_id", "n_bytes", "kept", "spans", "carried")


def repeated_text_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings leaves of every document: sizes, removed runs and a digest of the rest."""
    return remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
