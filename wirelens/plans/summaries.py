"""Summaries of articles from their own sentences."""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.operators.joins import BROADCAST_MAX_ROWS
from wirelens.operators.ordered import DEFAULT_BLOCK_LINES
from wirelens.plans.archive import KEY, article_ingest
from wirelens.sources import tables

SENTENCES = 3
_WHITE, _INITIALS, _NO_LETTER = re.compile(r"[ \t\n\x0b\f\r]+"), re.compile(r"(?:[A-Za-z]\.)+"), re.compile("[^a-z]+")
#: Scores this close, relative to the best, count as equal.
_TIE = 1e-9
# Executors get these functions with the job, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sentences(body: str) -> list[list[str]]:
    """The pieces between white space of each sentence. Initials such as ``U.S.`` end none."""
    found, open_ = [], []
    for piece in filter(None, _WHITE.split(body)):
        open_.append(piece)
        if piece[-1] in ".?!" and not _INITIALS.fullmatch(piece):
            found.append(open_)
            open_ = []
    return [*found, open_] if open_ else found


def summary(body: str, stop: frozenset[str], most: int = SENTENCES) -> str:
    """The sentences whose words are the most frequent in the text, in their own order.

    After each choice the weight of its words is squared, so that the next
    sentence tells something else. Of equally good sentences the earliest is
    taken. A text without words has an empty summary.
    """
    texts, words = [], []
    for pieces in sentences(body):
        held = [w for p in pieces if (w := _NO_LETTER.sub("", p.lower())) and w not in stop]
        if held:
            texts.append(" ".join(pieces))
            words.append(held)
    counts = Counter(w for held in words for w in held)
    total = counts.total()
    weight = {w: n / total for w, n in counts.items()}
    chosen: list[int] = []
    while len(chosen) < min(most, len(words)):
        scores = {i: sum(map(weight.__getitem__, held)) / len(held) for i, held in enumerate(words) if i not in chosen}
        least = max(scores.values()) * (1 - _TIE)
        chosen.append(next(i for i, score in scores.items() if score >= least))
        for w in set(words[chosen[-1]]):
            weight[w] **= 2
    return " ".join(texts[i] for i in sorted(chosen))


def article_summaries(spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Every archive article with a summary made of its three most telling sentences."""
    listed = tables.stop_words(spark, tables_dir).select("word").limit(BROADCAST_MAX_ROWS + 1).collect()
    if len(listed) > BROADCAST_MAX_ROWS:
        raise ValueError(f"the stop-word list has more than {BROADCAST_MAX_ROWS} words")
    stop = spark.sparkContext.broadcast(frozenset(r.word for r in listed))

    @F.pandas_udf("string")
    def summarised(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for bodies in batches:
            yield pd.Series([summary(b, stop.value) for b in bodies], dtype=object)

    return article_ingest(spark, tables_dir, block_lines).select(*KEY, "title", summarised("body").alias("summary"))
