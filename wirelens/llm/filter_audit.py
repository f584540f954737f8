"""How corpus filters interact: what each one removes, given those applied before it.

Each filter's failing documents are stored as a table of ids. What a run of
filters leaves and what the next one removes are then joins of ids, and do not
read the texts again. The order within a prefix doesn't change its survivors,
so all sets of filters are followed at once: a document is repeated for the
sets it may survive, and one anti-join per filter drops it from those that
hold a filter it fails.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.tables import by_bytes, documents, map_batches, staged
from wirelens.sources.tables import read_table

_NOT_CAPITALS = bytes(c for c in range(256) if not 65 <= c <= 90)
_SYMBOL = re.compile("[#$%&*|]")


def _short(text: str, words: list[bytes]) -> bool:
    return len(words) < 50


def _repetitive(text: str, words: list[bytes]) -> bool:
    return 100 * len(set(words)) < 65 * len(words)


def _shouting(text: str, words: list[bytes]) -> bool:
    return 100 * len(text.encode().translate(None, _NOT_CAPITALS)) > 5 * len(text)


def _symbols(text: str, words: list[bytes]) -> bool:
    return _SYMBOL.search(text) is not None


#: Filters that judge a text by itself, each by its letter. They get the text and its words, and tell whether it fails.
TEXT_FILTERS: dict[str, Callable[[str, list[bytes]], bool]] = {"A": _short, "B": _repetitive, "C": _shouting, "D": _symbols}
#: The filter that a document fails if one with a smaller id has the same text.
COPIES = "E"


def failing_documents(texts: DataFrame, filters: dict[str, Callable[[str, list[bytes]], bool]] | None = None, copies: str | None = COPIES) -> dict[str, DataFrame]:
    """For each filter, a stored table ``doc_id`` of the documents that fail it.

    The texts are read once. A null text counts as empty.
    """
    filters = TEXT_FILTERS if filters is None else filters

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            failed, digests = [], []
            for text in batch.column("text").to_pylist():
                raw = text.encode()
                words = raw.split()
                failed.append([name for name, fails in filters.items() if fails(text, words)])
                digests.append(hashlib.blake2b(raw, digest_size=16).digest())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(failed, pa.list_(pa.string()))], ["doc_id", "digest", "failed"])

    rows = texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    judged = staged(map_batches(rows, judge, f"doc_id {kind}, digest binary, failed array<string>"), "judged_documents")
    found = {name: staged(judged.where(F.array_contains("failed", name)).select("doc_id"), "failing_ids") for name in filters}
    if copies:
        # All but the first holder of a text: joined by id, so that a text in very many documents is no hot key.
        first = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        later = judged.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")) & (judged["digest"] == first["digest"]), "left_anti")
        found[copies] = staged(later.select("doc_id"), "failing_ids")
    return found


def audit_filters(texts: DataFrame, failing: dict[str, DataFrame], labels: DataFrame) -> DataFrame:
    """Effects of every order of the filters, step by step, in each part of the corpus.

    ``texts`` has ``doc_id`` and ``part``, ``failing`` a table of ids for each
    filter (named by one letter), ``labels`` has ``doc_id, quality, toxic`` (1 or
    0; other values and missing documents count as no label). Returns ``part,
    filter_order, step`` with the documents ``kept`` after the step, ``removed`` by
    it, ``redundant`` (failing its filter but removed before), ``unique_fails``
    (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed with that
    label) and ``shapley``, the filter's removals summed over all orders.

    A null part counts as ``''``. Rows that repeat an id are all counted, and fail
    what any of them fails. An empty table gives an empty result.
    """
    names = sorted(failing)
    bit = {name: 1 << k for k, name in enumerate(names)}
    same_id = lambda left, right: left["doc_id"].eqNullSafe(right["doc_id"])
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(c) == 1).cast("int")).alias(c) for c in ("quality", "toxic")))
    every = texts.select("doc_id", F.coalesce(F.col("part").cast("string"), F.lit("")).alias("part"))
    either = None
    for ids in failing.values():
        either = ids if either is None else either.unionByName(ids)
    either = either.distinct()
    bad = every.join(either, same_id(every, either), "left_semi")
    bad = staged(bad.join(marks, "doc_id", "left").select("doc_id", "part", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("quality", "toxic"))), "failing_documents")

    # ``applied`` is a set of filters; a row stays while the document survives it.
    alive = bad.withColumn("applied", F.lit(0))
    for name in names:
        ids = failing[name]
        alive = alive.withColumn("applied", F.explode(F.array(F.col("applied"), F.col("applied") + bit[name])))
        alive = alive.join(ids, same_id(alive, ids) & (F.col("applied").bitwiseAND(bit[name]) != 0), "left_anti")
    alive = staged(alive, "surviving_documents")
    kept = alive.groupBy("part", "applied").agg(F.count("*").alias("alive"))
    removed = None
    for name in names:
        ids = failing[name]
        before = alive.where(F.col("applied").bitwiseAND(bit[name]) == 0)
        now = before.join(ids, same_id(before, ids), "left_semi").groupBy("part", "applied").agg(
            F.count("*").alias("removed"), F.sum("quality").alias("good_lost"), F.sum("toxic").alias("toxic_lost")
        ).withColumn("filter", F.lit(name))
        removed = now if removed is None else removed.unionByName(now)
    removed = staged(removed, "filter_removals")

    orders = F.explode(F.lit(["".join(order) for order in itertools.permutations(names)])).alias("filter_order")
    totals = every.groupBy("part").agg(F.count("*").alias("documents"))
    sizes = totals.join(bad.groupBy("part").agg(F.count("*").alias("failing")), "part", "left").na.fill(0)
    steps = sizes.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(names)))).alias("step"))
    value = lambda letter: F.element_at(F.create_map(*(F.lit(v) for pair in bit.items() for v in pair)), letter)
    applied = F.aggregate(F.split(F.expr("substring(filter_order, 1, step - 1)"), ""), F.lit(0), lambda a, letter: a + F.coalesce(F.when(letter != "", value(letter)), F.lit(0)))
    steps = steps.withColumn("filter", F.expr("substring(filter_order, step, 1)")).withColumn("applied", applied)
    alone = removed.where(F.col("applied") == 0).select("part", "filter", F.col("removed").alias("fails"))
    others = F.lit(sum(bit.values())) - value(F.col("filter"))
    only = removed.where(F.col("applied") == others).select("part", "filter", F.col("removed").alias("unique_fails"))
    after = kept.withColumnRenamed("applied", "after")
    found = steps.withColumn("after", F.col("applied") + value(F.col("filter"))).join(removed, ["part", "filter", "applied"], "left")
    found = found.join(after, ["part", "after"], "left").join(alone, ["part", "filter"], "left").join(only, ["part", "filter"], "left").na.fill(0)
    shares = found.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return found.join(shares, ["part", "filter"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("failing") + F.col("alive")).alias("kept"), "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost", "shapley",
    )


def corpus_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order of five corpus filters, audited for each source of the corpus."""
    texts = documents(spark, tables_dir)
    return audit_filters(texts.select("doc_id", F.col("source").alias("part")), failing_documents(texts), read_table(spark, tables_dir, "labels"))
