"""Headline jobs: selection, bags of words, lexicon matching and sentiment.

Headlines come from the glued framing (lines joined with no separator, cut at
each ``<STORY``), so a title broken over two lines is glued and records need
no closer. Scores use the lexicon built from the raw word-list lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.functions.text import (
    between_first,
    codes,
    headline_tokens,
    story_time,
    strip_low,
    tag_field,
    utc_date,
)
from wirelens.operators import lexicon as lx
from wirelens.operators import sentiment as sent
from wirelens.operators.framing import open_records
from wirelens.operators.ordered import DEFAULT_BLOCK_LINES
from wirelens.plans.archive import ARCHIVE_FRAMES_SQL, story_time_sql, tag_sql
from wirelens.session import job_dir
from wirelens.sinks import versioned
from wirelens.sources import tables

KEY = ["source_file", "news_no"]


def headlines(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES, extra: bool = False
) -> DataFrame:
    """Records with a non-empty title: ``source_file, news_no, title``.

    With ``extra`` the record's ``story_time``, ``topics`` and ``places`` are
    added for the reports that slice sentiment by them.
    """
    rec = open_records(tables.wire_lines(spark, tables_dir), block_lines)
    cols = [*KEY, tag_field("record", "TITLE").alias("title")]
    if extra:
        cols += [
            story_time(between_first("record", "<DATE>", "</DATE>")).alias("story_time"),
            F.array_distinct(codes("record", "TOPICS")).alias("topics"),
            F.array_distinct(codes("record", "PLACES")).alias("places"),
        ]
    return rec.select(*cols).where(F.col("title") != "")


def select_headlines(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Every headline the sentiment job scores, with its per-file record number."""
    return headlines(spark, tables_dir, block_lines)


def bag_of_words(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Token counts per scored headline (the empty token included)."""
    t = sent.tokens(headlines(spark, tables_dir, block_lines))
    return t.groupBy(*KEY, F.col("token").alias("word")).agg(F.count("*").alias("freq"))


def lexicon_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One weighted entry per distinct word of the two lists."""
    return lx.lexicon(tables.lexicon_lines(spark, tables_dir))


def lexicon_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-list entries that are repeated, on both lists, or unreachable."""
    return lx.audit(tables.lexicon_lines(spark, tables_dir))


def lexicon_matches(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Per headline, each matched entry with its weight and count."""
    m = sent.matched_tokens(headlines(spark, tables_dir, block_lines), lexicon_load(spark, tables_dir))
    return m.groupBy(*KEY, F.col("token").alias("word"), "weight").agg(F.count("*").alias("freq"))


def scored_headlines(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES, extra: bool = False
) -> DataFrame:
    """Headlines with ``matched_words``, ``score`` and ``polarity``."""
    h = headlines(spark, tables_dir, block_lines, extra)
    carry = ("title", "story_time", "topics", "places") if extra else ("title",)
    return sent.score(h, lexicon_load(spark, tables_dir), carry=carry)


def headline_sentiment(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Score every headline, publish the results table, and return it.

    The table is keyed by ``(source_file, news_no)``; each run commits a new
    version, so a rerun replaces the results instead of adding copies.
    """
    scored = scored_headlines(spark, tables_dir, block_lines).select(
        *KEY, "title", "matched_words", "score", "polarity"
    )
    path = f"{job_dir(spark, 'headline_sentiment')}/results"
    versioned.write_table(scored, path)
    return versioned.read_table(spark, path)


def sentiment_by_file(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Per file and overall: headlines by polarity and the mean score."""
    s = scored_headlines(spark, tables_dir, block_lines)
    g = s.rollup("source_file").agg(
        F.count("*").alias("headlines"),
        F.count_if(F.col("polarity") == "Positive").alias("positive"),
        F.count_if(F.col("polarity") == "Negative").alias("negative"),
        F.count_if(F.col("polarity") == "Neutral").alias("neutral"),
        F.avg("score").alias("avg_score"),
        F.grouping("source_file").alias("_g"),
    )
    return g.drop("_g")


def extreme_headlines(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES, k: int = 10
) -> DataFrame:
    """The ``k`` highest- and ``k`` lowest-scoring headlines (a top-k report).

    Each side is a global top-k, which Spark runs as a per-partition top-k
    followed by a merge of the partial lists, never a full sort.
    """
    s = scored_headlines(spark, tables_dir, block_lines).select(*KEY, "title", "score")
    top = s.orderBy(F.col("score").desc(), *KEY).limit(k)
    bottom = s.orderBy(F.col("score").asc(), *KEY).limit(k)
    sides = top.withColumn("side", F.lit("top")).unionByName(bottom.withColumn("side", F.lit("bottom")))
    w = Window.partitionBy("side").orderBy(
        F.when(F.col("side") == "top", -F.col("score")).otherwise(F.col("score")), *KEY
    )
    return sides.select(
        "side", F.row_number().over(w).cast("int").alias("rank"), *KEY, "title", "score"
    )


def lexicon_hit_counts(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Per lexicon entry: headlines it matches and token occurrences, zeros included."""
    lex = lexicon_load(spark, tables_dir)
    m = sent.matched_tokens(headlines(spark, tables_dir, block_lines), lex)
    hits = m.groupBy(F.col("token").alias("word")).agg(
        F.countDistinct(*KEY).alias("headlines"), F.count("*").alias("occurrences")
    )
    out = lex.join(hits, "word", "left")
    return out.select(
        "word",
        "weight",
        F.coalesce("headlines", F.lit(0)).cast("bigint").alias("headlines"),
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
    )


def headline_word_cooccurrence(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Unordered pairs of distinct headline tokens and the headlines holding both.

    Pairs are formed inside each headline (its distinct tokens only), then
    counted with a partial aggregation, so no headline meets another.
    """
    h = headlines(spark, tables_dir, block_lines)
    toks = F.array_sort(F.array_distinct(F.filter(headline_tokens("title"), lambda t: t != "")))
    x = h.select(*KEY, toks.alias("t"))
    a = x.select(*KEY, "t", F.posexplode("t").alias("i", "word_a"))
    pairs = a.select(
        *KEY, "word_a", F.explode(F.slice("t", F.col("i") + 2, F.size("t"))).alias("word_b")
    )
    return pairs.groupBy("word_a", "word_b").agg(F.count("*").alias("headlines"))


def sentiment_daily_trend(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Daily headline sentiment and the mean score over the trailing seven days."""
    s = scored_headlines(spark, tables_dir, block_lines, extra=True).where(
        F.col("story_time").isNotNull()
    )
    daily = s.groupBy(utc_date("story_time").alias("day")).agg(
        F.count("*").alias("headlines"),
        F.sum("score").alias("_sum"),
        F.count_if(F.col("polarity") == "Positive").alias("positive"),
        F.count_if(F.col("polarity") == "Negative").alias("negative"),
    )
    # One row per day: a single ordered window over a few hundred rows.
    w = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "day",
        "headlines",
        (F.col("_sum") / F.col("headlines")).alias("avg_score"),
        "positive",
        "negative",
        (F.sum("_sum").over(w) / F.sum("headlines").over(w)).alias("avg_score_7d"),
    )


def _by_topic(s: DataFrame) -> DataFrame:
    return s.select(
        "*", F.explode_outer(F.when(F.size("topics") > 0, F.col("topics"))).alias("topic")
    )


def sentiment_by_topic(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Headline sentiment per topic code; headlines without topics under null."""
    s = _by_topic(scored_headlines(spark, tables_dir, block_lines, extra=True))
    return s.groupBy("topic").agg(
        F.count("*").alias("headlines"),
        F.avg("score").alias("avg_score"),
        F.count_if(F.col("polarity") == "Positive").alias("positive"),
        F.count_if(F.col("polarity") == "Negative").alias("negative"),
        F.count_if(F.col("polarity") == "Neutral").alias("neutral"),
    )


def topic_sentiment_weekly_change(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Per topic and ISO week (Monday start): mean score and change from the week before."""
    s = scored_headlines(spark, tables_dir, block_lines, extra=True).where(
        F.col("story_time").isNotNull()
    )
    s = s.select("*", F.explode(F.col("topics")).alias("topic"))
    day = utc_date("story_time")
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    weekly = s.groupBy("topic", week.alias("week")).agg(
        F.count("*").alias("headlines"), F.avg("score").alias("avg_score")
    )
    w = Window.partitionBy("topic").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    prev = F.first("avg_score").over(w)
    return weekly.select("topic", "week", "headlines", "avg_score", (F.col("avg_score") - prev).alias("change"))


def polarity_place_topic_cube(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Distinct headlines per place, topic and polarity, with every subtotal."""
    s = scored_headlines(spark, tables_dir, block_lines, extra=True)
    none = F.array(F.lit("none"))
    x = s.select(
        *KEY,
        "polarity",
        F.explode(F.when(F.size("places") > 0, F.col("places")).otherwise(none)).alias("place"),
        F.when(F.size("topics") > 0, F.col("topics")).otherwise(none).alias("_topics"),
    ).select(*KEY, "polarity", "place", F.explode("_topics").alias("topic"))
    # A headline id that is compact and exact: one BIGINT per (file, record).
    cube = x.cube("place", "topic", "polarity").agg(
        F.countDistinct(*KEY).alias("headlines")
    )
    return cube.select("place", "topic", "polarity", "headlines")


def company_sentiment(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """How often stories mention each company, and how those stories' headlines score.

    The wire marks a company as ``&lt;NAME>``, anywhere in a record. Mentions
    are counted within their record, so only one row per story and company
    reaches the aggregation.
    """
    rec = open_records(tables.wire_lines(spark, tables_dir), block_lines)
    names = F.transform(F.regexp_extract_all("record", F.lit("&lt;([^<>&]+)>"), F.lit(1)), strip_low)
    rec = rec.select(*KEY, tag_field("record", "TITLE").alias("title"), F.array_remove(names, "").alias("names"))
    rec = rec.where((F.col("title") != "") & (F.size("names") > 0))
    stories = sent.score(rec, lexicon_load(spark, tables_dir), carry=("names",))
    each = stories.select("names", "score", "polarity", F.explode(F.array_distinct("names")).alias("company"))
    mentions = F.size(F.filter("names", lambda name: name == F.col("company")))
    return each.groupBy("company").agg(
        F.count("*").alias("stories"),
        F.sum(mentions).alias("mentions"),
        F.avg("score").alias("avg_score"),
        *[F.count_if(F.col("polarity") == p).alias(p.lower()) for p in ("Positive", "Negative", "Neutral")],
    )


# --- Reference SQL (DuckDB) --------------------------------------------------


#: Headlines of the glued framing, their tokens and the lexicon.
HEADLINE_TOKENS_SQL = f"""
{ARCHIVE_FRAMES_SQL},
heads AS (
  SELECT source_file, news_no, {tag_sql('record', 'TITLE')} AS title FROM open_records),
kept AS (SELECT * FROM heads WHERE title <> ''),
toks AS (
  SELECT source_file, news_no, title,
         unnest(list_transform(regexp_split_to_array(lower(title), '[ \\t\\n\\x0B\\f\\r]+'),
                lambda t: regexp_replace(t, '[^a-z]', '', 'g'))) AS token
  FROM kept),
lex AS (
  SELECT line AS word, CAST(max(CASE WHEN list_name = 'positive' THEN 1 ELSE -1 END) AS INTEGER) AS weight
  FROM lexicon_lines WHERE NOT starts_with(line, ';') AND line <> '' GROUP BY line)
"""
SELECT_HEADLINES_SQL = f"WITH {HEADLINE_TOKENS_SQL} SELECT source_file, news_no, title FROM kept"
BAG_OF_WORDS_SQL = (
    f"WITH {HEADLINE_TOKENS_SQL} SELECT source_file, news_no, token AS word, count(*)::BIGINT AS freq "
    "FROM toks GROUP BY ALL"
)
LEXICON_LOAD_SQL = f"WITH {HEADLINE_TOKENS_SQL} SELECT word, weight FROM lex"
LEXICON_MATCHES_SQL = (
    f"WITH {HEADLINE_TOKENS_SQL} SELECT source_file, news_no, token AS word, weight, count(*)::BIGINT AS freq "
    "FROM toks JOIN lex ON token = word GROUP BY source_file, news_no, token, weight"
)
HEADLINE_SCORES_SQL = f"""
{HEADLINE_TOKENS_SQL},
scored AS (
  SELECT source_file, news_no, title,
         coalesce(sum(weight), 0)::BIGINT AS score,
         coalesce(array_to_string(list_sort(list_distinct(list(token) FILTER (WHERE weight IS NOT NULL))), ', '), '')
           AS matched_words
  FROM toks LEFT JOIN lex ON token = word GROUP BY source_file, news_no, title),
labelled AS (
  SELECT *, CASE WHEN score > 0 THEN 'Positive' WHEN score < 0 THEN 'Negative' ELSE 'Neutral' END AS polarity
  FROM scored)
"""
HEADLINE_SENTIMENT_SQL = (
    f"WITH {HEADLINE_SCORES_SQL} SELECT source_file, news_no, title, matched_words, score, polarity FROM labelled"
)
SENTIMENT_BY_FILE_SQL = (
    f"WITH {HEADLINE_SCORES_SQL} "
    "SELECT source_file, count(*)::BIGINT AS headlines, "
    "count(*) FILTER (WHERE polarity = 'Positive')::BIGINT AS positive, "
    "count(*) FILTER (WHERE polarity = 'Negative')::BIGINT AS negative, "
    "count(*) FILTER (WHERE polarity = 'Neutral')::BIGINT AS neutral, avg(score) AS avg_score "
    "FROM labelled GROUP BY ROLLUP (source_file)"
)
LEXICON_HIT_COUNTS_SQL = (
    f"WITH {HEADLINE_TOKENS_SQL} "
    "SELECT l.word, l.weight, count(DISTINCT CASE WHEN t.token IS NOT NULL THEN (t.source_file, t.news_no) END)::BIGINT AS headlines, "
    "count(t.token)::BIGINT AS occurrences FROM lex l LEFT JOIN toks t ON t.token = l.word GROUP BY l.word, l.weight"
)
HEADLINE_WORD_COOCCURRENCE_SQL = (
    f"WITH {HEADLINE_TOKENS_SQL}, d AS (SELECT DISTINCT source_file, news_no, token FROM toks WHERE token <> '') "
    "SELECT a.token AS word_a, b.token AS word_b, count(*)::BIGINT AS headlines FROM d a JOIN d b "
    "ON a.source_file = b.source_file AND a.news_no = b.news_no AND a.token < b.token GROUP BY ALL"
)
EXTREME_HEADLINES_SQL = (
    f"WITH {HEADLINE_SCORES_SQL} "
    "SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY score DESC, source_file, news_no) AS INTEGER) AS rank, "
    "source_file, news_no, title, score FROM labelled QUALIFY rank <= 10 "
    "UNION ALL SELECT 'bottom', CAST(row_number() OVER (ORDER BY score ASC, source_file, news_no) AS INTEGER), "
    "source_file, news_no, title, score FROM labelled QUALIFY row_number() OVER (ORDER BY score ASC, source_file, news_no) <= 10"
)



#: Scored headlines with story time, distinct topics and places of the glued record.
HEADLINE_SLICES_SQL = f"""
{HEADLINE_SCORES_SQL},
sliced AS (
  SELECT l.*, {story_time_sql('o.record')} AS story_time,
    list_distinct(CASE WHEN strpos(o.record, '<TOPICS>') > 0 AND strpos(o.record, '</TOPICS>') > strpos(o.record, '<TOPICS>')
         THEN regexp_extract_all(substr(o.record, strpos(o.record, '<TOPICS>') + 8,
              strpos(o.record, '</TOPICS>') - strpos(o.record, '<TOPICS>') - 8), '(?s)<D>(.*?)</D>', 1)
         ELSE []::VARCHAR[] END) AS topics,
    list_distinct(CASE WHEN strpos(o.record, '<PLACES>') > 0 AND strpos(o.record, '</PLACES>') > strpos(o.record, '<PLACES>')
         THEN regexp_extract_all(substr(o.record, strpos(o.record, '<PLACES>') + 8,
              strpos(o.record, '</PLACES>') - strpos(o.record, '<PLACES>') - 8), '(?s)<D>(.*?)</D>', 1)
         ELSE []::VARCHAR[] END) AS places
  FROM labelled l JOIN open_records o USING (source_file, news_no))
"""
SENTIMENT_BY_TOPIC_SQL = (
    f"WITH {HEADLINE_SLICES_SQL}, t AS (SELECT s.*, u.topic FROM sliced s "
    "LEFT JOIN LATERAL (SELECT unnest(CASE WHEN len(s.topics) > 0 THEN s.topics ELSE [NULL] END) AS topic) u ON TRUE) "
    "SELECT topic, count(*)::BIGINT AS headlines, avg(score) AS avg_score, "
    "count(*) FILTER (WHERE polarity = 'Positive')::BIGINT AS positive, "
    "count(*) FILTER (WHERE polarity = 'Negative')::BIGINT AS negative, "
    "count(*) FILTER (WHERE polarity = 'Neutral')::BIGINT AS neutral FROM t GROUP BY topic"
)
SENTIMENT_DAILY_TREND_SQL = (
    f"WITH {HEADLINE_SLICES_SQL}, d AS (SELECT CAST(story_time AS DATE) AS day, count(*)::BIGINT AS headlines, "
    "sum(score) AS s, count(*) FILTER (WHERE polarity = 'Positive')::BIGINT AS positive, "
    "count(*) FILTER (WHERE polarity = 'Negative')::BIGINT AS negative FROM sliced WHERE story_time IS NOT NULL GROUP BY 1) "
    "SELECT day, headlines, s / headlines AS avg_score, positive, negative, "
    "sum(s) OVER w / sum(headlines) OVER w AS avg_score_7d FROM d "
    "WINDOW w AS (ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"
)
TOPIC_SENTIMENT_WEEKLY_CHANGE_SQL = (
    f"WITH {HEADLINE_SLICES_SQL}, t AS (SELECT unnest(topics) AS topic, "
    "CAST(date_trunc('week', CAST(story_time AS DATE)) AS DATE) AS week, score FROM sliced WHERE story_time IS NOT NULL), "
    "w AS (SELECT topic, week, count(*)::BIGINT AS headlines, avg(score) AS avg_score FROM t GROUP BY ALL) "
    "SELECT a.topic, a.week, a.headlines, a.avg_score, a.avg_score - b.avg_score AS change FROM w a "
    "LEFT JOIN w b ON a.topic = b.topic AND b.week = a.week - INTERVAL 7 DAYS"
)
POLARITY_PLACE_TOPIC_CUBE_SQL = (
    f"WITH {HEADLINE_SLICES_SQL}, x AS (SELECT source_file, news_no, polarity, "
    "unnest(CASE WHEN len(places) > 0 THEN places ELSE ['none'] END) AS place, topics FROM sliced), "
    "y AS (SELECT source_file, news_no, polarity, place, "
    "unnest(CASE WHEN len(topics) > 0 THEN topics ELSE ['none'] END) AS topic FROM x) "
    "SELECT place, topic, polarity, count(DISTINCT (source_file, news_no))::BIGINT AS headlines "
    "FROM y GROUP BY CUBE (place, topic, polarity)"
)
LEXICON_AUDIT_SQL = r"""
WITH e AS (SELECT list_name, line AS word FROM lexicon_lines WHERE NOT starts_with(line, ';') AND line <> ''),
per AS (SELECT list_name, word, count(*)::BIGINT AS occurrences FROM e GROUP BY ALL),
both_lists AS (SELECT word FROM per GROUP BY word HAVING count(*) > 1)
SELECT list_name, word, 'repeated' AS issue, occurrences FROM per WHERE occurrences > 1
UNION ALL SELECT list_name, word, 'in_both', occurrences FROM per WHERE word IN (SELECT word FROM both_lists)
UNION ALL SELECT list_name, word, 'unreachable', occurrences FROM per WHERE NOT regexp_full_match(word, '[a-z]+')
"""
COMPANY_SENTIMENT_SQL = rf"""
WITH {HEADLINE_SCORES_SQL},
m AS (
  SELECT source_file, news_no,
         unnest(list_transform(regexp_extract_all(record, '&lt;([^<>&]+)>', 1),
                lambda c: regexp_replace(c, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'))) AS company
  FROM open_records),
c AS (SELECT source_file, news_no, company, count(*) AS n FROM m WHERE company <> '' GROUP BY ALL)
SELECT company, count(*)::BIGINT AS stories, sum(n)::BIGINT AS mentions, avg(score) AS avg_score,
       count(*) FILTER (WHERE score > 0)::BIGINT AS positive, count(*) FILTER (WHERE score < 0)::BIGINT AS negative,
       count(*) FILTER (WHERE score = 0)::BIGINT AS neutral
FROM c JOIN scored USING (source_file, news_no) GROUP BY company
"""
