"""Article-level jobs: body words, tf-idf, body sentiment, exports and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.functions.text import ASCII_WHITESPACE_RUN, corpus_words, utc_date
from wirelens.operators import sentiment as sent
from wirelens.operators.joins import join_derived, join_lookup
from wirelens.operators.ordered import DEFAULT_BLOCK_LINES
from wirelens.plans.archive import (
    ARCHIVE_FRAMES_SQL,
    RECORD_FULL_SQL,
    RECORD_META_SQL,
    RECORD_STATUS_SQL,
    article_table,
    article_words,
)
from wirelens.plans.headlines import lexicon_load, scored_headlines
from wirelens.session import job_dir, staged
from wirelens.sinks import versioned
from wirelens.sources import tables

KEY = ["source_file", "news_no"]
QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def body_words(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """``source_file, news_no, word``: kept words of every article body."""
    return article_words(spark, tables_dir, block_lines).select(*KEY, F.explode("words").alias("word"))


def body_term_freqs(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """``source_file, news_no, word, tf``: occurrences of each word in each body."""
    return body_words(spark, tables_dir, block_lines).groupBy(*KEY, "word").agg(
        F.count("*").alias("tf")
    )


def body_word_counts(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Per body word: total occurrences and the number of bodies holding it."""
    tf = body_term_freqs(spark, tables_dir, block_lines)
    return tf.groupBy("word").agg(
        F.sum("tf").cast("bigint").alias("freq"), F.count("*").alias("doc_freq")
    )


def tfidf_top_terms(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES, k: int = 5
) -> DataFrame:
    """The ``k`` words of each body with the highest tf-idf, ties by word.

    tf is the word's share of the body's words; idf is ``ln(N / df)`` with N
    the number of articles. The document frequencies form a table with one
    row per vocabulary word and are joined by word (broadcast only when the
    vocabulary is small).
    """
    arts = staged(article_words(spark, tables_dir, block_lines), "article_words")
    n = arts.count()
    df_ = arts.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("_df"))
    tf = arts.select(*KEY, F.size("words").alias("_len"), F.explode("words").alias("word")).groupBy(*KEY, "_len", "word").agg(F.count("*").alias("tf"))
    x = join_derived(tf, df_, "word")
    x = x.withColumn("tfidf", (F.col("tf") / F.col("_len")) * F.log(F.lit(n) / F.col("_df")))
    w = Window.partitionBy(*KEY).orderBy(F.col("tfidf").desc(), "word")
    r = x.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select(*KEY, F.col("rank").cast("int"), "word", "tfidf")


def vocabulary_growth(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Per story day: articles, words seen for the first time, running vocabulary."""
    arts = article_table(spark, tables_dir, block_lines).where(F.col("story_time").isNotNull())
    arts = arts.withColumn("day", utc_date("story_time"))
    per_day = arts.groupBy("day").agg(F.count("*").alias("articles"))
    w = arts.select("day", F.explode(corpus_words("body")).alias("word"))
    w = join_lookup(w, tables.stop_words(spark, tables_dir), "word", "left_anti")
    first = w.groupBy("word").agg(F.min("day").alias("day"))
    new = first.groupBy("day").agg(F.count("*").alias("new_words"))
    out = per_day.join(new, "day", "left").withColumn(
        "new_words", F.coalesce("new_words", F.lit(0)).cast("bigint")
    )
    # One row per day: the running total is a window over a tiny table.
    cum = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return out.select(
        "day", "articles", "new_words", F.sum("new_words").over(cum).cast("bigint").alias("cumulative_vocabulary")
    )


def body_sentiment(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Lexicon score, polarity and matched-token count of every article body."""
    arts = article_table(spark, tables_dir, block_lines).select(*KEY, "body")
    s = sent.score(arts, lexicon_load(spark, tables_dir), text="body")
    return s.select(
        *KEY,
        F.col("score").alias("body_score"),
        F.col("polarity").alias("body_polarity"),
        F.col("matches").cast("bigint").alias("body_matches"),
    )


def title_body_polarity_agreement(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Articles per (headline polarity, body polarity)."""
    b = body_sentiment(spark, tables_dir, block_lines)
    h = scored_headlines(spark, tables_dir, block_lines).select(
        *KEY, F.col("polarity").alias("title_polarity")
    )
    return h.join(b, KEY).groupBy("title_polarity", "body_polarity").agg(
        F.count("*").alias("articles")
    )


def export_articles_by_day(
    spark: SparkSession, tables_dir: str, out_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> str:
    """Write the articles as Parquet partitioned by story day.

    Each run commits the day partitions it wrote (null days included); a day
    then shows the rows of its latest commit, so a run replaces exactly the
    days it touches and a rerun gives the same table.
    """
    arts = article_table(spark, tables_dir, block_lines).select(
        *KEY, utc_date("story_time").alias("day"), "title", "body"
    )
    versioned.write_table(arts.hint("rebalance", "day"), out_dir, partition_by="day")
    return out_dir


def article_export_by_day(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Run the export and return the table as its readers see it."""
    path = export_articles_by_day(
        spark, tables_dir, f"{job_dir(spark, 'article_export_by_day')}/articles", block_lines
    )
    t = versioned.read_table(
        spark, path, partition_by="day", schema="source_file string, news_no int, day date, title string, body string"
    )
    return t.select(*KEY, F.col("day").cast("date"), "title", "body")


def approx_body_length_quantiles(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Approximate quantiles of body length (Greenwald-Khanna sketch, rank error 1e-4)."""
    arts = article_table(spark, tables_dir, block_lines)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = arts.agg(
        F.percentile_approx(F.length("body"), qs, 10_000).alias("_est")
    )
    return est.select(
        F.posexplode(qs).alias("_i", "q"), "_est"
    ).select("q", F.col("_est")[F.col("_i")].cast("bigint").alias("est_length"))


def sampled_polarity_share(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES,
    fraction: float = 0.05, seed: int = 7,
) -> DataFrame:
    """Polarity shares estimated from a Bernoulli sample of the scored headlines."""
    s = scored_headlines(spark, tables_dir, block_lines).select("polarity")
    sample = s.sample(withReplacement=False, fraction=fraction, seed=seed)
    if sample.isEmpty():  # too few headlines to sample
        sample = s
    counts = sample.groupBy("polarity").agg(F.count("*").alias("_n"))
    labels = spark.createDataFrame([("Positive",), ("Negative",), ("Neutral",)], "polarity string")
    x = labels.join(counts, "polarity", "left").withColumn("_n", F.coalesce("_n", F.lit(0)))
    total = F.sum("_n").over(Window.partitionBy())
    return x.select("polarity", (F.col("_n") / total).alias("est_share"))


def word_positions(articles: DataFrame) -> DataFrame:
    """``word, source_file, news_no, field, positions`` of the titles and bodies of articles.

    Stop words and one-letter words stay, so phrases can be found as words at
    consecutive positions. Whole articles are shuffled, not each of their words.
    """
    fields = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("text")) for f in ("title", "body")])
    texts = articles.repartition(*KEY).select(*KEY, F.explode(fields).alias("_f")).select(*KEY, "_f.field", "_f.text")
    # Cleaning the whole text before it is split gives the words of headline_tokens, with one pattern match per text.
    letters = F.regexp_replace(F.lower("text"), r"[^a-z \t\n\x0B\f\r]+", "")
    words = F.filter(F.split(letters, ASCII_WHITESPACE_RUN, -1), lambda w: w != "")
    found = texts.select(*KEY, "field", F.posexplode(words).alias("_at", "word"))
    return found.groupBy("word", *KEY, "field").agg(F.array_sort(F.collect_list(F.col("_at") + 1)).alias("positions"))


def article_word_index(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Publish a positional word index of all articles and return it.

    The index is written in word order, so a filter on ``word`` reads only the
    files and row groups that may hold it. A very common word spreads over
    several files by article.
    """
    # Dealing rows into ranges reads them twice, so they are stored first.
    index = staged(word_positions(article_table(spark, tables_dir, block_lines).select(*KEY, "title", "body")), "word_positions")
    order = ["word", *KEY]
    path = f"{job_dir(spark, 'article_word_index')}/index"
    versioned.write_table(index.repartitionByRange(*order).sortWithinPartitions(*order), path)
    return versioned.read_table(spark, path)


# --- Reference SQL (DuckDB) --------------------------------------------------

#: Ok articles, their kept body words (with position) and lexicon scores.
BODY_WORDS_SQL = f"""
{ARCHIVE_FRAMES_SQL}, {RECORD_STATUS_SQL}, {RECORD_META_SQL}, {RECORD_FULL_SQL},
arts AS (SELECT * FROM full_records WHERE status = 'ok'),
bw0 AS (
  SELECT source_file, news_no,
         unnest(string_split(lower(regexp_replace(replace(body, '&lt;', ''), '[^A-Za-z ]', '', 'g')), ' ')) AS word,
         generate_subscripts(string_split(lower(regexp_replace(replace(body, '&lt;', ''), '[^A-Za-z ]', '', 'g')), ' '), 1) AS pos
  FROM arts),
bw AS (SELECT * FROM bw0 WHERE length(word) >= 2 AND word NOT IN (SELECT word FROM stop_words)),
tf AS (SELECT source_file, news_no, word, count(*) AS tf FROM bw GROUP BY ALL)
"""
BODY_WORD_COUNTS_SQL = (
    f"WITH {BODY_WORDS_SQL} SELECT word, sum(tf)::BIGINT AS freq, count(*)::BIGINT AS doc_freq FROM tf GROUP BY word"
)
TFIDF_TOP_TERMS_SQL = (
    f"WITH {BODY_WORDS_SQL}, n AS (SELECT count(*) AS n FROM arts), "
    "df AS (SELECT word, count(*) AS df FROM tf GROUP BY word), "
    "len AS (SELECT source_file, news_no, sum(tf) AS len FROM tf GROUP BY ALL), "
    "x AS (SELECT tf.source_file, tf.news_no, tf.word, (tf.tf / len.len) * ln(n.n / df.df) AS tfidf "
    "FROM tf JOIN df USING (word) JOIN len USING (source_file, news_no), n) "
    "SELECT source_file, news_no, CAST(row_number() OVER (PARTITION BY source_file, news_no "
    "ORDER BY tfidf DESC, word) AS INTEGER) AS rank, word, tfidf FROM x QUALIFY rank <= 5"
)
VOCABULARY_GROWTH_SQL = (
    f"WITH {BODY_WORDS_SQL}, dated AS (SELECT source_file, news_no, CAST(story_time AS DATE) AS day FROM arts "
    "WHERE story_time IS NOT NULL), first AS (SELECT word, min(day) AS day FROM bw JOIN dated USING (source_file, news_no) "
    "GROUP BY word), per AS (SELECT day, count(*)::BIGINT AS articles FROM dated GROUP BY day), "
    "nw AS (SELECT day, count(*) AS new_words FROM first GROUP BY day) "
    "SELECT day, articles, coalesce(new_words, 0)::BIGINT AS new_words, "
    "(sum(coalesce(new_words, 0)) OVER (ORDER BY day))::BIGINT AS cumulative_vocabulary FROM per LEFT JOIN nw USING (day)"
)
BODY_SENTIMENT_SQL = (
    f"WITH {BODY_WORDS_SQL}, "
    "lex AS (SELECT line AS word, CAST(max(CASE WHEN list_name = 'positive' THEN 1 ELSE -1 END) AS INTEGER) AS weight "
    "FROM lexicon_lines WHERE NOT starts_with(line, ';') AND line <> '' GROUP BY line), "
    "bt AS (SELECT source_file, news_no, unnest(list_transform(regexp_split_to_array(lower(body), '[ \\t\\n\\x0B\\f\\r]+'), "
    "lambda t: regexp_replace(t, '[^a-z]', '', 'g'))) AS token FROM arts), "
    "s AS (SELECT source_file, news_no, coalesce(sum(weight), 0)::BIGINT AS body_score, count(weight)::BIGINT AS body_matches "
    "FROM bt LEFT JOIN lex ON token = word GROUP BY ALL) "
    "SELECT source_file, news_no, body_score, CASE WHEN body_score > 0 THEN 'Positive' WHEN body_score < 0 THEN 'Negative' "
    "ELSE 'Neutral' END AS body_polarity, body_matches FROM s"
)
ARTICLE_EXPORT_BY_DAY_SQL = (
    f"WITH {BODY_WORDS_SQL} SELECT source_file, news_no, CAST(story_time AS DATE) AS day, title, body FROM arts"
)
ARTICLE_WORD_INDEX_SQL = f"""
WITH {ARCHIVE_FRAMES_SQL}, {RECORD_STATUS_SQL},
texts AS (
  SELECT source_file, news_no, 'title' AS field, title AS content FROM status WHERE status = 'ok'
  UNION ALL SELECT source_file, news_no, 'body', body FROM status WHERE status = 'ok'),
words AS (
  SELECT source_file, news_no, field,
         list_filter(list_transform(regexp_split_to_array(lower(content), '[ \\t\\n\\x0B\\f\\r]+'),
                     lambda t: regexp_replace(t, '[^a-z]', '', 'g')), lambda t: t <> '') AS w
  FROM texts),
places AS (SELECT source_file, news_no, field, unnest(w) AS word, generate_subscripts(w, 1)::INTEGER AS pos FROM words)
SELECT word, source_file, news_no, field, list(pos ORDER BY pos) AS positions FROM places GROUP BY ALL
"""
