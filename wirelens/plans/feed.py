"""Feed monitoring reports, computed from the de-duplicated message table.

The messages come from the streaming de-duplication job
(:func:`wirelens.streaming.feed.feed_messages`), which counts each
``msg_id`` once with its earliest arrival, whatever order copies arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.functions.text import between_first, headline_tokens, story_time, utc_date, utc_floor
from wirelens.operators import sentiment as sent
from wirelens.operators.joins import join_lookup
from wirelens.operators.ordered import running
from wirelens.plans.headlines import lexicon_load
from wirelens.sources import tables
from wirelens.plans.archive import story_time_sql
from wirelens.streaming.feed import (
    FEED_HEADLINES_SQL,
    FEED_LATE_MESSAGES_SQL,
    FEED_MESSAGES_SQL,
    FEED_POLARITY_WINDOWS_SQL,
    feed_headlines,
    feed_messages,
)

#: A message arriving more than this long after its story time is late.
LATE_AFTER_HOURS = 6
#: Silence that ends a channel session.
SESSION_GAP_MINUTES = 30
#: Width of a sequence-number block when walking a channel's numbers in order.
SEQ_BLOCK = 1 << 16
_HOUR_US = 3_600_000_000
#: Width of the delay ranges in which the delays of a channel and day are ordered.
_DELAY_RANGE_US = 60_000_000


def _timed(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = feed_messages(spark, tables_dir)
    return m.withColumn("story_time", story_time(between_first("payload", "<DATE>", "</DATE>")))


def _delay_us() -> F.Column:
    return F.unix_micros("arrival") - F.unix_micros("story_time")


def feed_sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing sequence numbers per channel.

    Distinct numbers are walked in order inside fixed-width blocks; the gap
    between two blocks comes from a table with one row per block, so the
    busiest channel is never ordered in a single task.
    """
    seq = (
        tables.read_table(spark, tables_dir, tables.WIRE_FEED, "channel", "seq_no")
        .distinct()
        .withColumn("_block", F.floor(F.col("seq_no") / SEQ_BLOCK))
    )
    w = Window.partitionBy("channel", "_block").orderBy("seq_no")
    inside = seq.select("channel", "seq_no", F.lead("seq_no").over(w).alias("_next"))
    ends = seq.groupBy("channel", "_block").agg(F.min("seq_no").alias("_lo"), F.max("seq_no").alias("_hi"))
    wb = Window.partitionBy("channel").orderBy("_block")
    across = ends.select("channel", F.col("_hi").alias("seq_no"), F.lead("_lo").over(wb).alias("_next"))
    pairs = inside.unionByName(across).where(F.col("_next") > F.col("seq_no") + 1)
    return pairs.select(
        "channel",
        (F.col("seq_no") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("seq_no") - 1).alias("missing"),
    )


def feed_latency_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and arrival day: messages and delay median, 95th percentile, maximum.

    The percentiles are exact. Equal delays are counted first, and running
    counts go through ranges of delays, so no task orders a whole channel.
    """
    m = _timed(spark, tables_dir).where(F.col("story_time").isNotNull())
    group = F.struct("channel", utc_date("arrival").alias("day"))
    delays = m.select(group.alias("_group"), _delay_us().alias("_us")).groupBy("_group", "_us").agg(F.count("*").alias("_n"))
    ranges = delays.withColumn("_range", F.floor(F.col("_us") / _DELAY_RANGE_US))
    upto = running(ranges, "_n", "_before", group="_group", block="_range", order="_us")
    upto = upto.join(delays.groupBy("_group").agg(F.sum("_n").alias("messages")), "_group")
    reached = lambda percent: 100 * (F.col("_before") + F.col("_n")) >= percent * F.col("messages")
    return upto.groupBy("_group", "messages").agg(
        (F.min(F.when(reached(50), F.col("_us"))) / F.lit(1e6)).alias("median_delay"),
        (F.min(F.when(reached(95), F.col("_us"))) / F.lit(1e6)).alias("p95_delay"),
        (F.max("_us") / F.lit(1e6)).alias("max_delay"),
    ).select("_group.channel", "_group.day", "messages", "median_delay", "p95_delay", "max_delay")


def _on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = _timed(spark, tables_dir).where(F.col("story_time").isNotNull())
    return m.where(_delay_us() <= LATE_AFTER_HOURS * _HOUR_US)


def feed_late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages arriving more than six hours after their story time.

    The side output of :func:`feed_polarity_windows`. Both read the message
    table that the de-duplicating stream keeps, so an earlier arrival that is
    delivered in a later batch corrects them.
    """
    m = _timed(spark, tables_dir).where(_delay_us() > LATE_AFTER_HOURS * _HOUR_US)
    return m.select(
        "msg_id", "channel", "story_time", "arrival", (_delay_us() / F.lit(float(_HOUR_US))).alias("delay_hours")
    )


def feed_polarity_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly headline counts by polarity, by story time, late messages left out."""
    h = feed_headlines(_on_time(spark, tables_dir)).where(F.col("title") != "")
    s = sent.score(h.select("msg_id", "title"), lexicon_load(spark, tables_dir), key=("msg_id",))
    x = h.select("msg_id", utc_floor("story_time", 3600).alias("window_start")).join(s, "msg_id")
    return x.groupBy("window_start", "polarity").agg(F.count("*").alias("headlines"))


def feed_trending_words(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-stop headline words of each story-time hour."""
    h = feed_headlines(_on_time(spark, tables_dir)).where(F.col("title") != "")
    t = h.select(utc_floor("story_time", 3600).alias("window_start"), F.explode(headline_tokens("title")).alias("word"))
    t = join_lookup(t.where(F.col("word") != ""), tables.stop_words(spark, tables_dir), "word", "left_anti")
    c = t.groupBy("window_start", "word").agg(F.count("*").alias("occurrences"))
    w = Window.partitionBy("window_start").orderBy(F.col("occurrences").desc(), "word")
    r = c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select("window_start", F.col("rank").cast("int"), "word", "occurrences")


def feed_channel_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bursts of arrivals per channel, split at silences over 30 minutes.

    Messages are ordered by arrival inside (channel, day) blocks; the previous
    arrival and the session number are running values completed across
    blocks from one row per block.
    """
    m = feed_messages(spark, tables_dir).select("channel", "msg_id", "arrival")
    m = m.withColumn("_us", F.unix_micros("arrival")).withColumn("_day", F.floor(F.col("_us") / F.lit(86_400 * 1_000_000)))
    prev = running(m, "_us", "_prev", "max", group="channel", block="_day", order=["_us", "msg_id"])
    starts = prev.select(
        "channel", "msg_id", "arrival", "_us", "_day",
        (F.col("_prev").isNull() | (F.col("_us") - F.col("_prev") > SESSION_GAP_MINUTES * 60_000_000)).cast("int").alias("_start"),
    )
    numbered = running(starts, "_start", "_before", "sum", group="channel", block="_day", order=["_us", "msg_id"])
    numbered = numbered.withColumn("_session", F.col("_before") + F.col("_start"))
    return numbered.groupBy("channel", "_session").agg(
        F.min("arrival").alias("session_start"), F.max("arrival").alias("session_end"), F.count("*").alias("messages")
    ).drop("_session")


def feed_channel_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel and 15-minute window: deliveries, first arrivals, null payloads."""
    raw = tables.read_table(spark, tables_dir, tables.WIRE_FEED, "channel", "received_at", "payload")
    d = raw.groupBy("channel", utc_floor("received_at", 900).alias("window_start")).agg(
        F.count("*").alias("deliveries"), F.count_if(F.col("payload").isNull()).alias("null_payloads")
    )
    first = feed_messages(spark, tables_dir).groupBy(
        "channel", utc_floor("arrival", 900).alias("window_start")
    ).agg(F.count("*").alias("messages"))
    out = d.join(first, ["channel", "window_start"], "left")
    return out.select(
        "channel", "window_start", "deliveries",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"), "null_payloads",
    )


# --- Reference SQL (DuckDB) --------------------------------------------------

FEED_SEQUENCE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT channel, seq_no FROM wire_feed),
n AS (SELECT channel, seq_no, lead(seq_no) OVER (PARTITION BY channel ORDER BY seq_no) AS nxt FROM s)
SELECT channel, seq_no + 1 AS gap_start, nxt - 1 AS gap_end, nxt - seq_no - 1 AS missing FROM n WHERE nxt > seq_no + 1
"""
_DELAY = "epoch_us(arrival) - epoch_us(story_time)"
FEED_LATENCY_STATS_SQL = (
    f"WITH {FEED_HEADLINES_SQL}, t AS (SELECT channel, CAST(arrival AS DATE) AS day, ({_DELAY}) / 1e6 AS delay "
    f"FROM (SELECT m.*, {story_time_sql('m.payload')} AS story_time FROM msgs m) WHERE story_time IS NOT NULL) "
    "SELECT channel, day, count(*)::BIGINT AS messages, quantile_disc(delay, 0.5) AS median_delay, "
    "quantile_disc(delay, 0.95) AS p95_delay, max(delay) AS max_delay FROM t GROUP BY ALL"
)
FEED_TRENDING_WORDS_SQL = (
    f"WITH {FEED_HEADLINES_SQL}, t AS (SELECT date_trunc('hour', fk.story_time) AS window_start, ft.token AS word "
    f"FROM fk JOIN ft USING (msg_id) WHERE fk.story_time IS NOT NULL "
    f"AND (epoch_us(fk.arrival) - epoch_us(fk.story_time)) <= 6 * 3600000000 "
    "AND ft.token <> '' AND ft.token NOT IN (SELECT word FROM stop_words)), "
    "c AS (SELECT window_start, word, count(*)::BIGINT AS occurrences FROM t GROUP BY ALL) "
    "SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY occurrences DESC, word) AS INTEGER) "
    "AS rank, word, occurrences FROM c QUALIFY rank <= 5"
)
FEED_CHANNEL_SESSIONS_SQL = (
    f"WITH {FEED_MESSAGES_SQL}, o AS (SELECT channel, msg_id, arrival, lag(arrival) OVER (PARTITION BY channel "
    "ORDER BY arrival, msg_id) AS prev FROM msgs), s AS (SELECT *, sum(CASE WHEN prev IS NULL OR "
    "epoch_us(arrival) - epoch_us(prev) > 30 * 60000000 THEN 1 ELSE 0 END) OVER (PARTITION BY channel "
    "ORDER BY arrival, msg_id) AS sid FROM o) "
    "SELECT channel, min(arrival) AS session_start, max(arrival) AS session_end, count(*)::BIGINT AS messages "
    "FROM s GROUP BY channel, sid"
)
FEED_CHANNEL_VOLUME_SQL = (
    f"WITH {FEED_MESSAGES_SQL}, d AS (SELECT channel, time_bucket(INTERVAL 15 MINUTES, received_at) AS window_start, "
    "count(*)::BIGINT AS deliveries, count(*) FILTER (WHERE payload IS NULL)::BIGINT AS null_payloads "
    "FROM wire_feed GROUP BY ALL), f AS (SELECT channel, time_bucket(INTERVAL 15 MINUTES, arrival) AS window_start, "
    "count(*)::BIGINT AS messages FROM msgs GROUP BY ALL) "
    "SELECT channel, window_start, deliveries, coalesce(messages, 0)::BIGINT AS messages, null_payloads "
    "FROM d LEFT JOIN f USING (channel, window_start)"
)
