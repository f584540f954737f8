"""Exact near-duplicate search on word shingles.

Documents are linked if the Jaccard similarity of their 5-word shingles
reaches a threshold. The search is a grouped prefix join:

* Shingles have one global order, with those that many documents share last.
  Two linked sets then share a shingle among the first ``n - ceil(t n) + 1`` of
  each, their prefixes.
* Documents with the same prefix, size and set form one group, so copies take
  part once.
* Groups that share prefix shingles are candidates if they share enough of
  them; the texts of their documents decide.

A few first passes link each group only to one well-connected neighbour, which
joins most families of near copies. The last, complete pass then
looks only at pairs that are still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.tables import by_bytes, documents, map_batches, staged
from wirelens.operators.joins import join_lookup
from wirelens.operators.similarity import connected_components

SHINGLE = 5
#: Shared shingles that the global order knows the frequency of, at most. It affects speed alone.
COMMON_SHINGLES = 1 << 18
#: Passes that join families through hubs before the complete one. They affect speed alone.
HUB_ROUNDS = 2
_LOWER = bytes(range(256)).lower()
_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def shingles(text: str, size: int = SHINGLE) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text of fewer words has one shingle, the whole sequence; without words, none.
    """
    words = text.encode().translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    size = min(size, len(words))
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - size + 1
    h = np.full(n, size, np.uint64)
    for k in range(size):
        h = (h ^ codes[k : k + n]) * _M1
        h ^= h >> np.uint64(32)
    return np.unique(h * _M2)


def _common_shingles(texts: DataFrame, most: int) -> np.ndarray:
    """The shingles that most documents share, least common first.

    Counted over all documents. Tasks leave out those that they meet once, as
    a common shingle is met more often.
    """

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, limit=32 << 20):
            found = np.concatenate([shingles(t.as_py()) for t in batch.column("text")])
            found.sort()
            again = np.concatenate([[False], found[1:] == found[:-1], [False]])
            first, last = np.flatnonzero(~again[:-1] & again[1:]), np.flatnonzero(again[:-1] & ~again[1:])
            yield pa.RecordBatch.from_arrays([pa.array(found[first].view(np.int64)), pa.array(last - first + 1)], ["shingle", "n"])

    counts = map_batches(texts.select("text"), repeated, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.where("n > 3").orderBy(F.desc("n"), "shingle").limit(most).toPandas()
    return top["shingle"].to_numpy(np.int64).view(np.uint64)[::-1].copy()


def _prefix(found: np.ndarray, common: np.ndarray, ranks: np.ndarray, size: int) -> np.ndarray:
    """The first ``size`` of a text's shingles in the global order."""
    at = np.searchsorted(common, found).clip(max=max(0, len(common) - 1))
    known = common[at] == found if len(common) else np.zeros(len(found), bool)
    rare = found[~known]
    if len(rare) >= size:
        return rare[:size]
    late = found[known]
    return np.concatenate([rare, late[np.argsort(ranks[at[known]])]])[:size]


def _prefix_size(n: int | Column, percent: int):
    """``n - ceil(percent n / 100) + 1``."""
    if isinstance(n, int):
        return n - -(-percent * n // 100) + 1
    return n - F.ceil(n * percent / 100) + 1


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Of the pairs ``a, b`` of document ids, those whose texts are linked."""

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text_b"):
            keep, last, left = [], None, None
            for a, text_a, text_b in zip(batch.column("a").to_pylist(), batch.column("text_a"), batch.column("text_b"), strict=True):
                if a != last:
                    last, left = a, shingles(text_a.as_py())
                right = shingles(text_b.as_py())
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = staged(pairs, "candidate_pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    held = staged(join_lookup(texts, ids, "id", "left_semi"), "candidate_texts")
    sides = pairs.join(held.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    sides = sides.join(held.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return staged(map_batches(sides.select("a", "b", "text_a", "text_b"), linked, "a bigint, b bigint"), "links")


def link_near_duplicates(texts: DataFrame, percent: int = 75, common_shingles: int = COMMON_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every document.

    Two documents are linked if ``100 * shared >= percent * all`` of their
    distinct 5-word shingles; ``component_id`` is the smallest ``doc_id`` that
    links lead to, or the document's own. Texts without words, and null texts,
    have no shingles and no links. ``doc_id`` is an integer; rows with a null id
    get their size but no component. Rows that repeat an id are linked through it.
    """
    rows = texts.select(F.col("doc_id").cast("bigint").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    top = _common_shingles(rows, common_shingles)
    order = np.argsort(top)
    sent = texts.sparkSession.sparkContext.broadcast((top[order], order))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            out = []
            for text in batch.column("text").to_pylist():
                found = shingles(text)
                first = _prefix(found, *sent.value, _prefix_size(len(found), percent)) if len(found) else found
                out.append((len(found), xxhash.xxh3_128_digest(first.tobytes() + found.tobytes())))
            n, group = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n, pa.int64()), pa.array(group, pa.binary())], ["id", "n", "group"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            found = [shingles(t) for t in batch.column("text").to_pylist()]
            first = [_prefix(f, *sent.value, _prefix_size(len(f), percent)) if len(f) else f for f in found]
            held = np.array([len(f) for f in first])
            n = np.repeat([len(f) for f in found], held)
            left = n - np.concatenate([np.arange(k) for k in held])
            columns = [np.concatenate(first).view(np.int64), np.repeat(batch.column("id").to_numpy(), held), n, left]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shingle", "id", "n", "left"])

    described = staged(map_batches(rows, describe, "id bigint, n bigint, group binary"), "shingle_groups")
    groups = described.where("n > 0 and id is not null").groupBy("n", "group").agg(F.min("id").alias("head"), F.count("*").alias("members"))
    copies = described.join(groups.where("members > 1"), ["n", "group"]).where("id != head").select("id", "head")
    copies = staged(copies.distinct(), "copies")
    heads = join_lookup(rows.where("id is not null"), copies.select("id"), "id", "left_anti")

    # ``left`` counts the shingles of a set from this one on, in the global order.
    postings = map_batches(heads, post, "shingle bigint, id bigint, n bigint, left bigint")
    shared = staged(_shared_postings(postings), "shared_shingles")

    # Linked sets of sizes m and n share at least ceil(p (m + n) / (100 + p)) shingles. What the
    # prefixes don't share must come from behind the prefix of one of them.
    behind = lambda n: F.col(n) - _prefix_size(F.col(n), percent)
    enough = F.ceil(percent * (F.col("na") + F.col("nb")) / (100 + percent)) - F.greatest(behind("na"), behind("nb"))
    sizes_fit = "100 * na >= {0} * nb and 100 * nb >= {0} * na".format(percent)

    # The text that a family's copies stem from shares most of its shingles, so it makes the best
    # first hub. Copies that are too far from it may be close to one of the others.
    shared = staged(shared.join(shared.groupBy("id").agg(F.count("*").alias("degree")), "id"), "ranked_shingles")
    links, placed = None, _between_families(shared, None)
    for turn in range(HUB_ROUNDS):
        rank = F.xxhash64("id", F.lit(turn)) if turn else F.col("degree")
        hubs = placed.groupBy("shingle").agg(F.max(F.struct(rank.alias("rank"), "id", "n", "component")).alias("hub"))
        star = placed.join(hubs, "shingle").where("component != hub.component")
        star = star.groupBy(F.col("hub.id").alias("a"), F.col("id").alias("b")).agg(
            F.count("*").alias("common"), F.min("hub.n").alias("na"), F.min("n").alias("nb")
        )
        # Other hubs may hold some of the shingles that the two share, so half of them is enough here.
        star = star.where(sizes_fit).where(2 * F.col("common") >= enough)
        nearest = star.groupBy("b").agg(F.max_by("a", F.struct("common", "a")).alias("a")).select("a", "b")
        found = _verified(nearest, rows, percent)
        links = found if links is None else links.unionByName(found)
        families = connected_components(texts.sparkSession, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
        placed = _between_families(shared, staged(families, "families"))

    # Whole families are compared first. The first shingle that two linked sets share has all others
    # behind it, so both sets need enough shingles left from there on.
    reach = (100 + percent) * F.col("left") - percent * F.col("n")
    held = placed.groupBy("shingle", "component").agg(F.min("n").alias("low"), F.max(reach).alias("reach"))
    # Texts from one template often fall short of even the smallest set on their common shingles.
    # They are left out before families meet, so that they aren't paired with each other.
    least = placed.groupBy("shingle").agg(F.min("n").alias("least"))
    held = staged(held.join(least, "shingle").where(F.col("reach") >= percent * F.col("least")), "families_in_reach")
    whole = lambda s: held.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in ("component", "low", "reach")))
    met = whole("a").join(whole("b"), "shingle").where(
        f"component_a < component_b and reach_a >= {percent} * low_b and reach_b >= {percent} * low_a"
    )
    met = staged(met.select("component_a", "component_b").distinct(), "family_pairs")

    # Members of a family with equal size and equal shared shingles are compared as one group, then
    # expanded. Groups are named by a hash; should two share a name, the texts still decide.
    members = placed.groupBy("id", "n", "component").agg(F.array_sort(F.collect_list("shingle")).alias("held"))
    members = staged(members.withColumn("group", F.xxhash64("component", "n", "held")), "family_members")
    alike = members.select("group", "component", "n", "held").distinct()
    side = lambda s: alike.select(*(F.col(c).alias(f"{c}{s}") for c in alike.columns))
    # The family with fewer groups meets the pairs first.
    sizes = alike.groupBy("component").agg(F.count("*").alias("groups"))
    sized = lambda s: sizes.select(F.col("component").alias(f"component_{s}"), F.col("groups").alias(f"groups_{s}"))
    pair = F.array("component_a", "component_b")
    met = met.join(sized("a"), "component_a").join(sized("b"), "component_b")
    met = met.select(F.when(F.col("groups_a") <= F.col("groups_b"), pair).otherwise(F.reverse(pair)).alias("pair"))
    met = met.select(F.col("pair")[0].alias("componenta"), F.col("pair")[1].alias("componentb"))
    few = side("a").join(met, "componenta")
    common = F.size(F.array_intersect("helda", "heldb"))
    apart = few.join(side("b"), "componentb").where(sizes_fit).where(common >= enough).select("groupa", "groupb")
    expand = lambda s: members.select(F.col("group").alias(f"group{s}"), F.col("id").alias(s))
    apart = apart.distinct().join(expand("a"), "groupa").join(expand("b"), "groupb").select("a", "b").distinct()
    more = _verified(apart, rows, percent)

    edges = links.unionByName(more).unionByName(copies.select(F.col("head").alias("a"), F.col("id").alias("b")))
    components = connected_components(texts.sparkSession, edges.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    return described.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _between_families(shared: DataFrame, families: DataFrame | None) -> DataFrame:
    """Postings with their ``component``, without the shingles that only one family holds."""
    if families is None:
        return shared.withColumn("component", F.col("id"))
    placed = shared.join(families.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    spread = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return staged(placed.join(spread.select("shingle"), "shingle"), "shingles_between_families")


def _shared_postings(postings: DataFrame) -> DataFrame:
    """Postings of the shingles that several groups hold.

    Tasks read sorted postings as a stream and remember one row at a time.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, joined = None, False  # the last row, and whether it shares its shingle with the row before
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            same = np.diff(rows.column("shingle").to_numpy()) == 0
            keep = np.concatenate([[joined], same]) | np.append(same, False)
            yield rows.slice(0, len(keep) - 1).filter(pa.array(keep[:-1]))
            held, joined = rows.slice(len(keep) - 1), bool(same[-1]) if len(same) else joined
        if joined:
            yield held

    return map_batches(postings.repartition("shingle").sortWithinPartitions("shingle"), shared, postings.schema)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's family of near duplicates, at a similarity of 0.75."""
    return link_near_duplicates(documents(spark, tables_dir))
