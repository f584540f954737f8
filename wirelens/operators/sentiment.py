"""Lexicon scoring of headlines and bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelens.functions.text import headline_tokens, polarity
from wirelens.operators.joins import join_lookup

KEY = ("source_file", "news_no")


def tokens(df: DataFrame, text: str = "title", key=KEY) -> DataFrame:
    """One row per headline token: ``*key, token`` (``''`` included)."""
    return df.select(*key, F.explode(headline_tokens(text)).alias("token"))


def matched_tokens(df: DataFrame, lex: DataFrame, text: str = "title", key=KEY) -> DataFrame:
    """Tokens equal to a lexicon entry: ``*key, token, weight``."""
    return join_lookup(tokens(df, text, key), lex.withColumnRenamed("word", "token"), "token")


def score(
    df: DataFrame, lex: DataFrame, text: str = "title", key=KEY, carry: tuple[str, ...] = ()
) -> DataFrame:
    """``*key, *carry, matched_words, score, polarity`` for every row of ``df``.

    The score is positive minus negative token occurrences. Matched words are
    the distinct matched tokens, sorted and joined by ``", "``. Rows without a
    match score 0 and stay in the result. Tokens are aggregated map-side first,
    so only one partial row per text is shuffled. ``carry`` columns of ``df``
    ride along through the aggregation, so the caller needs no join back.
    """
    toks = df.select(*key, *carry, F.explode(headline_tokens(text)).alias("token"))
    j = join_lookup(toks, lex.withColumnRenamed("word", "token"), "token", "left")
    agg = j.groupBy(*key).agg(
        *[F.first(c).alias(c) for c in carry],
        F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("score"),
        F.array_join(
            F.array_sort(F.collect_set(F.when(F.col("weight").isNotNull(), F.col("token")))), ", "
        ).alias("matched_words"),
        F.count(F.col("weight")).alias("matches"),
    )
    return agg.withColumn("polarity", polarity("score"))
