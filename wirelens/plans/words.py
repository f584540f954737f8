"""Word statistics over the whole archive text, markup included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.operators import words as wd
from wirelens.operators.joins import join_derived, join_lookup
from wirelens.plans.archive import ARCHIVE_FRAMES_SQL
from wirelens.session import job_dir
from wirelens.sinks import versioned
from wirelens.sources import tables


def archive_words(
    spark: SparkSession, tables_dir: str, block_lines: int = wd.BLOCK_LINES
) -> DataFrame:
    """Kept words of every archive file with their place in the file."""
    return wd.kept_words(
        tables.wire_lines(spark, tables_dir), tables.stop_words(spark, tables_dir), block_lines
    )


def word_counts(spark: SparkSession, tables_dir: str, block_lines: int = wd.BLOCK_LINES) -> DataFrame:
    """How often each non-stop word occurs over all files."""
    return wd.counts(archive_words(spark, tables_dir, block_lines))


def hapax_words(spark: SparkSession, tables_dir: str, block_lines: int = wd.BLOCK_LINES) -> DataFrame:
    """Words that occur exactly once in the whole archive."""
    return word_counts(spark, tables_dir, block_lines).where(F.col("freq") == 1).select("word")


def word_statistics(
    spark: SparkSession,
    tables_dir: str,
    block_lines: int = wd.BLOCK_LINES,
    hapax_out: str | None = None,
) -> DataFrame:
    """Vocabulary size, words seen once and the extremes, in one row.

    The word counts are written once to a fresh folder; the words seen once
    are published from there as a side table (under ``hapax_out`` or the
    job's folder) and the statistics are computed from the same counts.
    """
    stage = f"{job_dir(spark, 'word_statistics_stage', fresh=True)}/counts"
    word_counts(spark, tables_dir, block_lines).write.parquet(stage)
    freqs = spark.read.parquet(stage)
    out = hapax_out or f"{job_dir(spark, 'word_statistics')}/hapax_words"
    versioned.write_table(freqs.where(F.col("freq") == 1).select("word"), out)
    return wd.statistics(freqs)


def word_counts_by_file(
    spark: SparkSession, tables_dir: str, block_lines: int = wd.BLOCK_LINES
) -> DataFrame:
    """How often each non-stop word occurs in each file."""
    return wd.counts_by_file(archive_words(spark, tables_dir, block_lines))


def top_words_by_file(
    spark: SparkSession, tables_dir: str, block_lines: int = wd.BLOCK_LINES, k: int = 10
) -> DataFrame:
    """The ``k`` most frequent words of each file, ties by word.

    The rank filter is applied per partition before the final window
    (Spark's window group limit), so a large file's vocabulary is cut to
    ``k`` candidates per partition before it is gathered.
    """
    c = word_counts_by_file(spark, tables_dir, block_lines)
    w = Window.partitionBy("source_file").orderBy(F.col("freq").desc(), "word")
    r = c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return r.select("source_file", F.col("rank").cast("int"), "word", "freq")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        tables.wire_lines(spark, tables_dir)
        .select(F.col("file_name").alias("source_file"))
        .distinct()
    )


def vocabulary_by_file(
    spark: SparkSession, tables_dir: str, block_lines: int = wd.BLOCK_LINES
) -> DataFrame:
    """Per file: kept words, distinct words and words seen once (zeros for none)."""
    c = word_counts_by_file(spark, tables_dir, block_lines)
    per = c.groupBy("source_file").agg(
        F.sum("freq").alias("words"),
        F.count("*").alias("vocabulary_size"),
        F.count_if(F.col("freq") == 1).alias("hapax_count"),
    )
    out = _files(spark, tables_dir).join(per, "source_file", "left")
    return out.select(
        "source_file",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("words", "vocabulary_size", "hapax_count")],
    )


def bigram_counts(spark: SparkSession, tables_dir: str, block_lines: int = wd.BLOCK_LINES) -> DataFrame:
    """How often each pair of neighbouring kept words occurs, within files."""
    pairs = wd.bigrams(archive_words(spark, tables_dir, block_lines))
    return pairs.groupBy("first", "second").agg(F.count("*").alias("freq"))


def word_length_histogram(
    spark: SparkSession, tables_dir: str, block_lines: int = wd.BLOCK_LINES
) -> DataFrame:
    """Distinct words and occurrences per word length."""
    c = word_counts(spark, tables_dir, block_lines)
    return c.groupBy(F.length("word").cast("int").alias("length")).agg(
        F.count("*").alias("distinct_words"), F.sum("freq").cast("bigint").alias("occurrences")
    )


def word_frequency_ranks(
    spark: SparkSession, tables_dir: str, block_lines: int = wd.BLOCK_LINES
) -> DataFrame:
    """Rank-frequency table: rank = 1 + words with a higher count; share of all words.

    Ranks come from the table of distinct counts (far smaller than the
    vocabulary), so no window ever orders the whole vocabulary in one task.
    """
    c = word_counts(spark, tables_dir, block_lines)
    hist = c.groupBy("freq").agg(F.count("*").alias("_words"))
    w = Window.orderBy(F.col("freq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        "freq",
        (F.coalesce(F.sum("_words").over(w), F.lit(0)) + 1).cast("bigint").alias("rank"),
        F.sum(F.col("freq") * F.col("_words")).over(Window.partitionBy()).alias("_total"),
    )
    out = join_derived(c, ranks, "freq")
    return out.select("word", "freq", "rank", (F.col("freq") / F.col("_total")).alias("share"))


def stop_word_share_by_file(
    spark: SparkSession, tables_dir: str, block_lines: int = wd.BLOCK_LINES
) -> DataFrame:
    """Per file: all words, stop words among them, and their share."""
    raw = wd.raw_words(tables.wire_lines(spark, tables_dir), block_lines)
    stop = tables.stop_words(spark, tables_dir).select("word", F.lit(True).alias("_stop"))
    x = join_lookup(raw, stop, "word", "left")
    per = x.groupBy("source_file").agg(
        F.count("*").alias("total_words"), F.count("_stop").alias("stop_word_count")
    )
    out = _files(spark, tables_dir).join(per, "source_file", "left").select(
        "source_file",
        F.coalesce("total_words", F.lit(0)).cast("bigint").alias("total_words"),
        F.coalesce("stop_word_count", F.lit(0)).cast("bigint").alias("stop_word_count"),
    )
    return out.withColumn(
        "stop_share",
        F.when(F.col("total_words") > 0, F.col("stop_word_count") / F.col("total_words")),
    )


def words_unique_to_file(
    spark: SparkSession, tables_dir: str, block_lines: int = wd.BLOCK_LINES
) -> DataFrame:
    """Words found in exactly one file, with that file and their count there."""
    c = word_counts_by_file(spark, tables_dir, block_lines)
    g = c.groupBy("word").agg(
        F.count("*").alias("_files"), F.max(F.struct("source_file", "freq")).alias("_f")
    )
    return g.where(F.col("_files") == 1).select("word", "_f.source_file", "_f.freq")


def approx_vocabulary_size(
    spark: SparkSession, tables_dir: str, block_lines: int = wd.BLOCK_LINES
) -> DataFrame:
    """HyperLogLog estimate of the archive's distinct words (0.5% standard error)."""
    w = archive_words(spark, tables_dir, block_lines)
    return w.agg(F.approx_count_distinct("word", 0.005).cast("double").alias("est_vocabulary"))


def approx_distinct_words_by_file(
    spark: SparkSession, tables_dir: str, block_lines: int = wd.BLOCK_LINES
) -> DataFrame:
    """HyperLogLog estimate of each file's distinct words; 0 for a file without words."""
    w = archive_words(spark, tables_dir, block_lines)
    per = w.groupBy("source_file").agg(F.approx_count_distinct("word", 0.01).alias("_est"))
    out = _files(spark, tables_dir).join(per, "source_file", "left")
    return out.select("source_file", F.coalesce("_est", F.lit(0)).cast("double").alias("est_vocabulary"))


def approx_top_words(
    spark: SparkSession,
    tables_dir: str,
    block_lines: int = wd.BLOCK_LINES,
    support: float = 0.0015,
    tracked: int = 100_000,
) -> DataFrame:
    """Heavy hitters: words whose share of all kept words is at least ``support``.

    One pass with a frequent-items sketch of at most ``tracked`` words, however
    large the vocabulary; its counts are off by less than ``4 / tracked`` of all words.
    """
    w = archive_words(spark, tables_dir, block_lines)
    # No more than 1 / support words can reach the threshold.
    top = F.expr(f"approx_top_k(word, {int(2 / support)}, {tracked})")
    found = w.agg(top.alias("_top"), F.count("word").alias("_n")).select("_n", F.explode("_top").alias("_t"))
    return found.where(F.col("_t.count") >= F.lit(support) * F.col("_n")).select(
        F.col("_t.item").alias("word"), F.col("_t.count").cast("double").alias("est_freq")
    )


# --- Reference SQL (DuckDB) --------------------------------------------------
# Each file is rebuilt as one string, cleaned and split; exact, for small tables.


#: Every word of every file in order, before and after stop-word removal.
ARCHIVE_WORDS_SQL = f"""
{ARCHIVE_FRAMES_SQL},
split_words AS (
  SELECT file_name AS source_file,
         unnest(string_split(regexp_replace(replace(nl_text, '&lt;', ''), '[^A-Za-z ]', '', 'g'), ' ')) AS w,
         generate_subscripts(string_split(regexp_replace(replace(nl_text, '&lt;', ''), '[^A-Za-z ]', '', 'g'), ' '), 1) AS i
  FROM files),
all_words AS (SELECT source_file, lower(w) AS word, i FROM split_words WHERE length(w) >= 2),
kw AS (SELECT * FROM all_words WHERE word NOT IN (SELECT word FROM stop_words)),
wc AS (SELECT word, count(*)::BIGINT AS freq FROM kw GROUP BY word),
wf AS (SELECT source_file, word, count(*)::BIGINT AS freq FROM kw GROUP BY source_file, word)
"""
WORD_COUNTS_SQL = f"WITH {ARCHIVE_WORDS_SQL} SELECT word, freq FROM wc"
HAPAX_WORDS_SQL = f"WITH {ARCHIVE_WORDS_SQL} SELECT word FROM wc WHERE freq = 1"
WORD_STATISTICS_SQL = (
    f"WITH {ARCHIVE_WORDS_SQL} SELECT count(*)::BIGINT AS vocabulary_size, "
    "count(*) FILTER (WHERE freq = 1)::BIGINT AS hapax_count, "
    "arg_min(word, (-freq, word)) AS top_word, max(freq)::BIGINT AS top_freq, "
    "arg_min(word, (freq, word)) AS rare_word, min(freq)::BIGINT AS rare_freq FROM wc"
)
WORD_COUNTS_BY_FILE_SQL = f"WITH {ARCHIVE_WORDS_SQL} SELECT source_file, word, freq FROM wf"
TOP_WORDS_BY_FILE_SQL = (
    f"WITH {ARCHIVE_WORDS_SQL} SELECT source_file, "
    "CAST(row_number() OVER (PARTITION BY source_file ORDER BY freq DESC, word) AS INTEGER) AS rank, word, freq "
    "FROM wf QUALIFY rank <= 10"
)
VOCABULARY_BY_FILE_SQL = (
    f"WITH {ARCHIVE_WORDS_SQL} SELECT f.file_name AS source_file, coalesce(sum(freq), 0)::BIGINT AS words, "
    "count(word)::BIGINT AS vocabulary_size, count(word) FILTER (WHERE freq = 1)::BIGINT AS hapax_count "
    "FROM files f LEFT JOIN wf ON wf.source_file = f.file_name GROUP BY f.file_name"
)
BIGRAM_COUNTS_SQL = (
    f"WITH {ARCHIVE_WORDS_SQL}, p AS (SELECT word AS first, lead(word) OVER (PARTITION BY source_file ORDER BY i) AS second FROM kw) "
    "SELECT first, second, count(*)::BIGINT AS freq FROM p WHERE second IS NOT NULL GROUP BY ALL"
)
WORD_LENGTH_HISTOGRAM_SQL = (
    f"WITH {ARCHIVE_WORDS_SQL} SELECT CAST(length(word) AS INTEGER) AS length, count(*)::BIGINT AS distinct_words, "
    "sum(freq)::BIGINT AS occurrences FROM wc GROUP BY 1"
)
WORD_FREQUENCY_RANKS_SQL = (
    f"WITH {ARCHIVE_WORDS_SQL} SELECT word, freq, rank() OVER (ORDER BY freq DESC)::BIGINT AS rank, "
    "freq / sum(freq) OVER () AS share FROM wc"
)
STOP_WORD_SHARE_BY_FILE_SQL = (
    f"WITH {ARCHIVE_WORDS_SQL} SELECT f.file_name AS source_file, count(a.word)::BIGINT AS total_words, "
    "count(a.word) FILTER (WHERE a.word IN (SELECT word FROM stop_words))::BIGINT AS stop_word_count, "
    "CASE WHEN count(a.word) > 0 THEN stop_word_count / count(a.word) END AS stop_share "
    "FROM files f LEFT JOIN all_words a ON a.source_file = f.file_name GROUP BY f.file_name"
)
WORDS_UNIQUE_TO_FILE_SQL = (
    f"WITH {ARCHIVE_WORDS_SQL} SELECT word, arg_max(source_file, freq) AS source_file, max(freq)::BIGINT AS freq "
    "FROM wf GROUP BY word HAVING count(*) = 1"
)
