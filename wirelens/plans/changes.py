"""When coverage changes: bursts of words, and new levels in a topic's volume.

Each word or topic is solved by itself, from one small row per day on which it
occurs, so the work spreads over words and topics and grows with the data.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.functions.text import utc_date
from wirelens.operators.cosine import term_counts
from wirelens.operators.ordered import DEFAULT_BLOCK_LINES
from wirelens.plans.archive import article_metadata, article_table
from wirelens.session import checkpoint_root
from wirelens.sources import tables


def word_bursts(spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Periods in which a word appears in about twice its usual share of articles.

    Every day of a word is either normal or part of a burst, whichever explains
    its articles better; entering a burst has a price, so single busy days don't
    count. The cheapest sequence of states is found exactly.
    """
    checkpoint_root(spark)
    dated = article_table(spark, tables_dir, block_lines).where("story_time is not null")
    articles = dated.select(F.struct(utc_date("story_time").alias("day"), "source_file", "news_no").alias("id"), "body").checkpoint()
    # One row per calendar day.
    volume = sorted((r["day"], r["n"]) for r in articles.groupBy("id.day").agg(F.count("*").alias("n")).collect())
    days, held = [day for day, _ in volume], [n for _, n in volume]
    upto = np.concatenate([[0], np.cumsum(held)]).tolist()
    place, total, price = {day: k for k, day in enumerate(days)}, upto[-1], math.log(max(1, len(days)))

    per_day = term_counts(articles, tables.stop_words(spark, tables_dir)).groupBy("word", "id.day").agg(F.count("*").alias("n"))
    words = per_day.groupBy("word").agg(F.sum("n").alias("total"), F.array_sort(F.collect_list(F.struct("day", "n"))).alias("days"))
    # A burst of a word gains ln 2 for each of its articles at most.
    words = words.where((2 * F.col("total") < total) & (F.col("total") * math.log(2) >= price - 1e-9))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def better(one: tuple, other: tuple) -> tuple:
            """The solution that gains more, or has fewer burst days. Solutions are ``gain, burst days, last run, runs before``."""
            if abs(one[0] - other[0]) > 1e-9:
                return one if one[0] > other[0] else other
            return one if one[1] <= other[1] else other

        for batch in batches:
            found = []
            for word, of_word, occurs in zip(*(batch.column(c).to_pylist() for c in ("word", "total", "days")), strict=True):
                share = of_word / total
                absent = math.log((1 - 2 * share) / (1 - share))
                calm, burst = (0.0, 0, None), None
                for at in occurs:
                    day, n = place[at["day"]], at["n"]
                    gain = n * math.log(2) + (held[day] - n) * absent
                    fresh = (calm[0] - price + gain, calm[1] + 1, (day, day, n, calm[2]))
                    if burst:  # the burst may go on through the days without the word
                        first, last, articles_in, before = burst[2]
                        gap = (upto[day] - upto[last + 1]) * absent
                        fresh = better(fresh, (burst[0] + gap + gain, burst[1] + day - last, (first, day, articles_in + n, before)))
                    burst = fresh
                    calm = better(calm, burst)
                run = calm[2]
                while run:
                    found.append((word, days[run[0]], days[run[1]], run[2]))
                    run = run[3]
            if found:
                kinds = [pa.string(), pa.date32(), pa.date32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], ["word", "first_day", "last_day", "articles"])

    return words.mapInArrow(solve, "word string, first_day date, last_day date, articles bigint")


def topic_volume_breaks(spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Stretches of days on which a topic keeps one level of stories a day.

    The days of the archive are cut where that explains the topic's counts best;
    each cut has a price. The best cuts are found exactly, from the last day
    backwards.
    """
    checkpoint_root(spark)
    dated = article_metadata(spark, tables_dir, block_lines).where("story_time is not null").select(utc_date("story_time").alias("day"), "topics").checkpoint()
    begin, end = dated.agg(F.min("day"), F.max("day")).first()
    length = (end - begin).days + 1 if begin else 0
    daily = dated.select("day", F.explode(F.array_distinct("topics")).alias("topic")).groupBy("topic", "day").agg(F.count("*").alias("n"))
    topics = daily.groupBy("topic").agg(F.collect_list(F.struct("day", "n")).alias("days"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        price = math.log(max(1, length))
        for batch in batches:
            found = []
            for topic, counts in zip(batch.column("topic").to_pylist(), batch.column("days").to_pylist(), strict=True):
                upto = np.zeros(length + 1)
                for at in counts:
                    upto[(at["day"] - begin).days + 1] = at["n"]
                upto = np.cumsum(upto)
                cost, cuts, ends = np.zeros(length + 1), np.zeros(length + 1, int), np.zeros(length + 1, int)
                for first in reversed(range(length)):
                    records, days = upto[first + 1 :] - upto[first], np.arange(1, length - first + 1)
                    stretch = -records * np.log(np.where(records > 0, records, 1) / days) * (records > 0)
                    further = np.arange(first + 1, length + 1) < length
                    sums, more = stretch + price * further + cost[first + 1 :], cuts[first + 1 :] + further
                    equal = np.flatnonzero(sums <= sums.min() + 1e-6)
                    best = equal[np.argmin(more[equal])]  # the fewest cuts, then the earliest
                    cost[first], cuts[first], ends[first] = sums[best], more[best], first + 1 + best
                first = 0
                while first < length:
                    last, n = int(ends[first]), int(upto[ends[first]] - upto[first])
                    found.append((topic, begin + dt.timedelta(first), begin + dt.timedelta(last - 1), n, n / (last - first)))
                    first = last
            if found:
                kinds = [pa.string(), pa.date32(), pa.date32(), pa.int64(), pa.float64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], ["topic", "from_day", "to_day", "records", "records_per_day"]
                )

    return topics.mapInArrow(solve, "topic string, from_day date, to_day date, records bigint, records_per_day double")
