"""Search of a training corpus for passages of evaluation benchmarks.

The corpus is stored as a positional inverted index in shards of consecutive
documents: for each word of a shard, its positions. A passage is looked up by
its rarest word; where a shard has that word, the positions of the other words,
less their distance from it, must agree.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.tables import by_bytes, documents, map_batches, staged
from wirelens.sources.tables import read_table

PHRASE = 10
#: Bytes of benchmark text that are sent to the executors at a time.
ITEM_BYTES = 8 << 20
#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_WORDS = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()

INDEX_SCHEMA = "doc_ids array<bigint>, sizes array<int>, terms array<binary>, counts array<int>, positions array<int>"


def words(text: str) -> list[bytes]:
    """Lower-case words: runs of digits, ASCII letters and any non-ASCII characters."""
    return text.encode().translate(_WORDS).split()


def build_index(texts: DataFrame) -> DataFrame:
    """Positional index of ``doc_id, text``, one row per shard.

    ``positions`` lists the word positions of each of ``terms`` in turn,
    ``counts`` how many each has. Positions run through the ``doc_ids`` of the
    shard, which have ``sizes`` words. Null texts have no words.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.binary()), pa.list_(pa.int32()), pa.list_(pa.int32())]
        for batch in by_bytes(batches):
            known: dict[bytes, int] = {}
            ids, sizes = [], []
            for text in batch.column("text").to_pylist():
                found = words(text)
                sizes.append(len(found))
                ids.append(np.fromiter((known.setdefault(w, len(known)) for w in found), np.int32, len(found)))
            flat = np.concatenate(ids)
            row = [batch.column("doc_id").to_pylist(), sizes, list(known), np.bincount(flat, minlength=len(known)), np.argsort(flat, kind="stable")]
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names)

    names = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]
    rows = texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(rows, index, INDEX_SCHEMA)


class Shard(NamedTuple):
    """One row of the index, ready for lookups of some of its ``terms``."""

    terms: dict[bytes, int]
    ends: np.ndarray
    positions: np.ndarray
    doc_ends: np.ndarray

    def list_of(self, term: int) -> np.ndarray:
        return self.positions[self.ends[term - 1] if term else 0 : self.ends[term]]

    def find(self, phrase: list[int], slack: int) -> np.ndarray:
        """First positions of a phrase of known terms; each word may be ``slack`` words off its place."""
        lists = [self.list_of(t) for t in phrase]
        order = sorted(range(len(phrase)), key=lambda i: len(lists[i]))
        at = lists[order[0]].astype(np.int64)
        doc = np.searchsorted(self.doc_ends, at, side="right")
        begin, end = np.concatenate([[0], self.doc_ends])[doc], self.doc_ends[doc]
        starts = at - order[0]
        for i in order[1:]:
            low, high = np.maximum(starts + i - slack, begin), np.minimum(starts + i + slack, end - 1)
            near = np.searchsorted(lists[i], low)
            fits = (near < len(lists[i])) & (low <= high)
            fits[fits] = lists[i][near[fits]] <= high[fits]
            starts, begin, end = starts[fits], begin[fits], end[fits]
            if not len(starts):
                break
        return starts


class Passages(NamedTuple):
    """Benchmark items to search for.

    ``starts`` has the phrases of each word that is the rarest in them, as runs
    of neighbouring phrases: ``item, first, end``.
    """

    items: list[tuple[str | None, list[bytes]]]
    starts: dict[bytes, list[tuple[int, int, int]]]
    vocabulary: pa.Array


def plan_search(items: list[tuple[str | None, list[bytes]]], phrase_words: int) -> Passages:
    """Find the rarest word of every phrase; rare is what few items hold."""
    held = Counter(w for _, text in items for w in set(text))
    starts: dict[bytes, list[tuple[int, int, int]]] = {}
    for item, (_, text) in enumerate(items):
        size = min(phrase_words, len(text))
        for first in range(len(text) - size + 1 if text else 0):
            runs = starts.setdefault(min(text[first : first + size], key=lambda w: (held[w], w)), [])
            if runs and runs[-1][0] == item and runs[-1][2] == first:
                runs[-1] = (item, runs[-1][1], first + 1)
            else:
                runs.append((item, first, first + 1))
    return Passages(items, starts, pa.array(list(held), pa.binary()))


def search_index(index: DataFrame, items: DataFrame, phrase_words: int = PHRASE, slack: int = 0) -> DataFrame:
    """Passages of ``items`` (``item_id, text``) in an indexed corpus.

    Every run of ``phrase_words`` words of an item is searched; an item with
    fewer, but not none, is searched whole. Returns a row per document and item
    with a match: ``doc_id, item_id`` (a string), ``spans`` and ``near`` (runs of
    matched words, as ``first, end`` word positions in the document). ``near`` also
    has the matches whose words lie up to ``slack`` words from their places. Items
    without words are ignored; those without an id have a null ``item_id``. Items go
    to the executors in blocks of bounded size.
    """
    known = items.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / ITEM_BYTES))
    found = None
    for block in range(blocks):
        part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        matches = _search_block(index, plan_search([(r["item_id"], words(r["text"])) for r in part.toLocalIterator()], phrase_words), phrase_words, slack)
        found = matches if found is None else found.unionByName(matches)
    return found


def _search_block(index: DataFrame, passages: Passages, phrase_words: int, slack: int) -> DataFrame:
    sent = index.sparkSession.sparkContext.broadcast(passages)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in range(batch.num_rows):
                array = lambda name: batch.column(name)[r].values
                terms = array("terms")
                asked = np.flatnonzero(pc.is_in(terms, sent.value.vocabulary).to_numpy(zero_copy_only=False))
                shard = Shard(
                    dict(zip(terms.take(pa.array(asked)).to_pylist(), asked.tolist(), strict=True)),
                    np.cumsum(array("counts").to_numpy()), array("positions").to_numpy(), np.cumsum(array("sizes").to_numpy()),
                )
                docs = array("doc_ids")
                rows = [(docs[d].as_py(), *match) for d, *match in _matches(shard, sent.value, phrase_words, slack)]
                if rows:
                    spans = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))
                    kinds = [pa.int64(), pa.string(), spans, spans]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "item_id", "spans", "near"])

    spans = "array<struct<first:bigint,end:bigint>>"
    return map_batches(index, search, f"doc_id bigint, item_id string, spans {spans}, near {spans}")


def _matches(shard: Shard, passages: Passages, phrase_words: int, slack: int) -> Iterator[tuple[int, str | None, list[dict], list[dict]]]:
    """``document (by its place in the shard), item id, spans, near`` of all matches in a shard."""
    hits: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}
    for word in shard.terms.keys() & passages.starts.keys():
        for item, first, end in passages.starts[word]:
            text = passages.items[item][1]
            size = min(phrase_words, len(text))
            ids = [shard.terms.get(w, -1) for w in text[first : end + size - 1]]
            for k in range(end - first):
                phrase = ids[k : k + size]
                if -1 not in phrase and len(near := shard.find(phrase, slack)):
                    exact, loose = hits.setdefault(item, ([], []))
                    exact.append(shard.find(phrase, 0) if slack else near)
                    loose.append(near)
    for item, (exact, loose) in hits.items():
        name, text = passages.items[item]
        size = min(phrase_words, len(text))
        spans = _runs_by_document(shard, exact, size, 0)
        for doc, near in _runs_by_document(shard, loose, size, slack).items():
            yield doc, name, spans.get(doc, []), near


def _runs_by_document(shard: Shard, hits: list[np.ndarray], size: int, slack: int) -> dict[int, list[dict]]:
    """Matched runs of words in each document, from the places where phrases begin."""
    starts = np.unique(np.concatenate(hits))
    # With slack, a phrase may begin or end outside the document that holds its words.
    doc = np.searchsorted(shard.doc_ends, starts + (size // 2 if slack else 0), side="right").clip(max=len(shard.doc_ends) - 1)
    found: dict[int, list[dict]] = {}
    for d in np.unique(doc).tolist():
        begin = int(shard.doc_ends[d - 1]) if d else 0
        runs = found.setdefault(d, [])
        for s in starts[doc == d].tolist():
            first, end = max(s - begin, 0), min(s + size, int(shard.doc_ends[d])) - begin
            if runs and first <= runs[-1]["end"]:
                runs[-1]["end"] = max(end, runs[-1]["end"])
            else:
                runs.append({"first": first, "end": end})
    return found


def _covered(spans: str) -> Column:
    """Number of words inside the runs of all items."""
    return F.aggregate(
        F.array_sort(F.flatten(spans)),
        F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["first"], a["end"]))).alias("n"), F.greatest(a["end"], s["end"]).alias("end")),
        lambda a: a["n"],
    )


def find_contamination(texts: DataFrame, items: DataFrame, phrase_words: int = PHRASE, slack: int = 0) -> DataFrame:
    """Benchmark passages in each document.

    Returns ``doc_id, n_words, n_hit`` (words inside matches), ``items`` (ids of the
    matched items, sorted as strings) and ``n_near`` for every document. ``n_near``
    also counts the words of matches that lie up to ``slack`` words from their
    places. Items without an id count in the words alone. Rows with equal ids share
    their matches. An empty corpus gives an empty result.
    """
    index = staged(build_index(texts), "positional_index", wide=True)
    sizes = index.select(F.explode(F.arrays_zip("doc_ids", "sizes")).alias("d")).select(F.col("d.doc_ids").alias("doc_id"), F.col("d.sizes").cast("bigint").alias("n_words"))
    found = search_index(index, items, phrase_words, slack).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(F.size("spans") > 0, F.col("item_id")))).alias("items"),
        F.collect_list("spans").alias("spans"), F.collect_list("near").alias("near"),
    ).select("doc_id", _covered("spans").alias("n_hit"), "items", _covered("near").alias("n_near"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stand in passages of benchmark items, and a digest of those items' ids.

    ``n_near`` also counts passages whose words lie up to one place off, as
    where a word was put in or left out.
    """
    found = find_contamination(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark", "item_id", "text"), slack=1)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near",
    )
