"""Article store maintenance: collapse rerun copies and merge new articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.operators.ordered import DEFAULT_BLOCK_LINES
from wirelens.plans.archive import ARCHIVE_FRAMES_SQL, RECORD_STATUS_SQL, article_ingest
from wirelens.session import job_dir
from wirelens.sinks import versioned
from wirelens.sources import tables

KEY = ["source_file", "news_no"]
_ROW = ["title", "body", "loaded_at", "load_id"]


def current_rows(store: DataFrame) -> DataFrame:
    """One row per key: the latest ``loaded_at``, then the larger ``load_id``,
    then the greater body (null lowest); ``copies`` counts the key's rows.

    A single aggregation with partial ``max_by`` per key, so a key with many
    copies never gathers its rows in one place.
    """
    order = F.struct("loaded_at", "load_id", F.col("body").isNotNull(), "body")
    g = store.groupBy(*KEY).agg(
        F.max_by(F.struct(*_ROW), order).alias("_r"), F.count("*").alias("copies")
    )
    return g.select(*KEY, *[F.col(f"_r.{c}").alias(c) for c in _ROW], "copies")


def article_store_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse the store to one current row per key, publish it and return it."""
    out = current_rows(tables.article_store(spark, tables_dir))
    path = f"{job_dir(spark, 'article_store_dedupe')}/store"
    versioned.write_table(out, path)
    return versioned.read_table(spark, path)


def article_store_upsert(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Ingest the archive, merge it into the store, publish the store atomically.

    New keys are inserted, keys among the new articles take the new title and
    body, other keys keep their current row. The merged store is committed as
    one new version, so readers see the old store or the new one, and a
    restart simply commits again with the same rows.
    """
    new = article_ingest(spark, tables_dir, block_lines)
    cur = current_rows(tables.article_store(spark, tables_dir)).select(
        *KEY, F.col("title").alias("_st"), F.col("body").alias("_sb"), F.lit(True).alias("_old")
    )
    n = new.select(*KEY, F.col("title").alias("_nt"), F.col("body").alias("_nb"), F.lit(True).alias("_new"))
    j = cur.join(n, KEY, "full_outer")
    same = F.col("_st").eqNullSafe(F.col("_nt")) & F.col("_sb").eqNullSafe(F.col("_nb"))
    origin = (
        F.when(F.col("_old").isNull(), "new")
        .when(F.col("_new").isNull(), "kept")
        .when(same, "unchanged")
        .otherwise("updated")
    )
    merged = j.select(
        *KEY,
        F.when(F.col("_new").isNotNull(), F.col("_nt")).otherwise(F.col("_st")).alias("title"),
        F.when(F.col("_new").isNotNull(), F.col("_nb")).otherwise(F.col("_sb")).alias("body"),
        origin.alias("origin"),
    )
    path = f"{job_dir(spark, 'article_store_upsert')}/store"
    versioned.write_table(merged, path)
    return versioned.read_table(spark, path)


def article_versions(store: DataFrame) -> DataFrame:
    """The dated versions of each article, from the copies that load runs left.

    Neighbouring copies with equal title and body form one version; a text
    that comes back after a change starts a new one. An article has a copy per
    load run, so its copies are ordered in one task, which spills if need be.
    """
    order = Window.partitionBy(*KEY).orderBy("loaded_at", "load_id", "body", "title")
    text = F.struct("title", "body")
    changed = (F.row_number().over(order) == 1) | ~F.lag(text).over(order).eqNullSafe(text)
    copies = store.select(*KEY, *_ROW, changed.cast("int").alias("_new"))
    copies = copies.withColumn("version", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    versions = copies.groupBy(*KEY, "version").agg(
        F.first("title").alias("title"), F.first("body").alias("body"), F.min("loaded_at").alias("valid_from"), F.count("*").alias("copies")
    )
    ends = F.lead("valid_from").over(Window.partitionBy(*KEY).orderBy("version"))
    return versions.select(*KEY, "version", "title", "body", "valid_from", ends.alias("valid_to"), "copies")


def article_store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the version history of the article store and return it; a rerun replaces it."""
    path = f"{job_dir(spark, 'article_store_history')}/versions"
    versioned.write_table(article_versions(tables.article_store(spark, tables_dir)), path)
    return versioned.read_table(spark, path)


# --- Reference SQL (DuckDB) --------------------------------------------------

_CURRENT_SQL = """
cur AS (
  SELECT source_file, news_no,
         arg_max_null(title, (loaded_at, load_id, body IS NOT NULL, body)) AS title,
         arg_max_null(body, (loaded_at, load_id, body IS NOT NULL, body)) AS body,
         max(loaded_at) AS loaded_at,
         arg_max_null(load_id, (loaded_at, load_id, body IS NOT NULL, body)) AS load_id,
         count(*)::BIGINT AS copies
  FROM article_store GROUP BY source_file, news_no)
"""
ARTICLE_STORE_DEDUPE_SQL = (
    f"WITH {_CURRENT_SQL} SELECT source_file, news_no, title, body, loaded_at, load_id, copies FROM cur"
)
ARTICLE_STORE_UPSERT_SQL = (
    f"WITH {ARCHIVE_FRAMES_SQL}, {RECORD_STATUS_SQL}, {_CURRENT_SQL}, "
    "n AS (SELECT source_file, news_no, title, body FROM status WHERE status = 'ok') "
    "SELECT coalesce(n.source_file, c.source_file) AS source_file, coalesce(n.news_no, c.news_no) AS news_no, "
    "CASE WHEN n.news_no IS NOT NULL THEN n.title ELSE c.title END AS title, "
    "CASE WHEN n.news_no IS NOT NULL THEN n.body ELSE c.body END AS body, "
    "CASE WHEN c.news_no IS NULL THEN 'new' WHEN n.news_no IS NULL THEN 'kept' "
    "WHEN c.title IS NOT DISTINCT FROM n.title AND c.body IS NOT DISTINCT FROM n.body THEN 'unchanged' "
    "ELSE 'updated' END AS origin FROM n FULL OUTER JOIN cur c USING (source_file, news_no)"
)
ARTICLE_STORE_HISTORY_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, news_no ORDER BY loaded_at, load_id, body NULLS FIRST, title NULLS FIRST) AS i
  FROM article_store),
c AS (
  SELECT o.*, p.i IS NULL OR p.title IS DISTINCT FROM o.title OR p.body IS DISTINCT FROM o.body AS changed
  FROM o LEFT JOIN o p ON p.source_file = o.source_file AND p.news_no = o.news_no AND p.i = o.i - 1),
v AS (SELECT *, (count(*) FILTER (WHERE changed) OVER (PARTITION BY source_file, news_no ORDER BY i))::INTEGER AS version FROM c)
SELECT source_file, news_no, version, any_value(title) AS title, any_value(body) AS body, min(loaded_at) AS valid_from,
       lead(min(loaded_at)) OVER (PARTITION BY source_file, news_no ORDER BY version) AS valid_to, count(*)::BIGINT AS copies
FROM v GROUP BY source_file, news_no, version
"""
