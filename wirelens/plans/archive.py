"""Batch jobs over the news archive: framing, fields, validation and metadata.

Every job takes the session and the folder holding the input tables, and
returns a DataFrame. Jobs that publish a table write it under the session's
checkpoint folder as a new committed version and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.functions.text import corpus_words, utc_date
from wirelens.operators import articles as art
from wirelens.operators.framing import closed_records, open_records
from wirelens.operators.joins import join_lookup
from wirelens.operators.ordered import DEFAULT_BLOCK_LINES, running
from wirelens.session import job_dir
from wirelens.sinks import versioned
from wirelens.sources import tables

KEY = ["source_file", "news_no"]
#: Records per ordering block when a per-file order over records is needed.
RECORD_BLOCK = 1 << 16
#: Longest stop list that goes into an expression; a longer one is joined.
STOP_LIST = 10_000


def _closed(spark: SparkSession, tables_dir: str, block_lines: int) -> DataFrame:
    return closed_records(tables.wire_lines(spark, tables_dir), block_lines)


def scan_closed_records(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Every record of every archive file, with its text and whether it closed."""
    return _closed(spark, tables_dir, block_lines)


def scan_open_records(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Records framed as the headline job reads them: lines glued, no closer needed."""
    return open_records(tables.wire_lines(spark, tables_dir), block_lines)


def extract_fields(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Title and body of every record, closed or not (null when a tag is missing)."""
    return art.with_fields(_closed(spark, tables_dir, block_lines)).select(
        *KEY, "title", "body"
    )


def record_status(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """``source_file, news_no, status, title, body`` of every record."""
    return art.with_status(_closed(spark, tables_dir, block_lines)).select(
        *KEY, "status", "title", "body"
    )


def rejected_records(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Records the ingest refuses, with the first rule they break."""
    return (
        record_status(spark, tables_dir, block_lines)
        .where(F.col("status") != art.OK)
        .select(*KEY, "status", "title")
    )


def missing_body_report(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Closed records that have a title (possibly empty) but no body."""
    rec = art.with_fields(_closed(spark, tables_dir, block_lines))
    return rec.where(
        F.col("closed") & F.col("title").isNotNull() & F.col("body").isNull()
    ).select(*KEY, "title")


def record_status_summary(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Records per file and status, plus per-status totals (``source_file`` null)."""
    st = record_status(spark, tables_dir, block_lines)
    rolled = st.rollup("status", "source_file").agg(F.count("*").alias("records"))
    return rolled.where(F.col("status").isNotNull()).select(
        "source_file", "status", F.col("records").cast("bigint")
    )


#: What the ingest writes, one row per record. Only articles keep their body.
INGESTED = "source_file string, news_no int, title string, body string, status string"


def ingest_articles(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    block_lines: int = DEFAULT_BLOCK_LINES,
) -> str:
    """Frame, validate and publish the archive's records in one write.

    The table has a folder for each status: the articles (``ok``), the titles
    without a body (``missing_body``) and the rest of the quarantine. It is
    committed as a new version, so a rerun or a restart after a stop leaves each
    key exactly once. Returns the table's path, for :func:`ingested`.
    """
    path = f"{out_dir or job_dir(spark, 'article_ingest')}/records"
    rec = art.with_status(_closed(spark, tables_dir, block_lines))
    body = F.when(F.col("status") == art.OK, F.col("body"))
    versioned.write_table(rec.select(*KEY, "title", body.alias("body"), "status"), path, folders_by="status")
    return path


def ingested(spark: SparkSession, path: str, *statuses: str) -> DataFrame:
    """``source_file, news_no, title, body, status`` of the ingested records with these statuses.

    Only their folders are read.
    """
    return versioned.read_table(spark, path, schema=INGESTED).where(F.col("status").isin(*statuses))


def article_ingest(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Run the ingest and return the published articles."""
    path = ingest_articles(spark, tables_dir, block_lines=block_lines)
    return ingested(spark, path, art.OK).select(*KEY, "title", "body")


def article_table(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Ok records with their metadata, as the article-level reports use them."""
    rec = art.with_metadata(art.with_status(_closed(spark, tables_dir, block_lines)))
    return rec.where(F.col("status") == art.OK)


def article_words(spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES, *columns: Column) -> DataFrame:
    """``source_file, news_no, words`` and ``columns`` of every article.

    ``words`` are those of the body in order, without stop words. A stop list of
    usual length is looked up within each body, so words stay with their article.
    """
    words = article_table(spark, tables_dir, block_lines).select(*KEY, *columns, corpus_words("body").alias("words"))
    stop = tables.stop_words(spark, tables_dir).where("word is not null")
    listed = [r["word"] for r in stop.limit(STOP_LIST + 1).collect()]
    if len(listed) <= STOP_LIST:
        return words.withColumn("words", F.filter("words", lambda w: ~w.isin(listed)))
    found = join_lookup(words.select(*KEY, F.posexplode("words").alias("pos", "word")), stop, "word", "left_anti")
    kept = found.groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("pos", "word"))).alias("_w"))
    kept = kept.select(*KEY, F.transform("_w", lambda s: s["word"]).alias("words"))
    return words.drop("words").join(kept, KEY, "left").withColumn("words", F.coalesce("words", F.array().cast("array<string>")))


def article_metadata(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Identifiers, split, story time, topics and places of every record."""
    rec = art.with_metadata(_closed(spark, tables_dir, block_lines))
    return rec.select(
        *KEY, "newid", "split", "story_time", "topics", "places", "closed"
    )


def topic_counts(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Records per topic code, overall and per training or test split."""
    meta = article_metadata(spark, tables_dir, block_lines)
    t = meta.select("split", F.explode(F.array_distinct("topics")).alias("topic"))
    return t.groupBy("topic").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("split") == "TRAIN").alias("train"),
        F.count_if(F.col("split") == "TEST").alias("test"),
    )


def duplicate_newids(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Story ids held by more than one record, with how many records and files."""
    meta = article_metadata(spark, tables_dir, block_lines).where(F.col("newid").isNotNull())
    g = meta.groupBy("newid").agg(
        F.count("*").alias("records"), F.countDistinct("source_file").alias("files")
    )
    return g.where(F.col("records") > 1)


def latest_story_version(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """The latest version of each re-sent story, with its number of versions."""
    a = article_table(spark, tables_dir, block_lines).where(F.col("newid").isNotNull())
    rank = F.struct(
        F.col("story_time").isNotNull(), F.col("story_time"), F.col("source_file"), F.col("news_no")
    )
    keep = F.struct("source_file", "news_no", "story_time", "title", "body")
    g = a.groupBy("newid").agg(F.max_by(keep, rank).alias("v"), F.count("*").alias("versions"))
    return g.select(
        "newid", "v.source_file", "v.news_no", "v.story_time", "v.title", "v.body", "versions"
    )


def late_records(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Records dated more than a day before an earlier record of the same file."""
    meta = article_metadata(spark, tables_dir, block_lines).where(F.col("story_time").isNotNull())
    meta = meta.withColumn("_block", F.floor(F.col("news_no") / RECORD_BLOCK))
    x = running(
        meta, "story_time", "prior_max", "max", group="source_file", block="_block", order="news_no"
    )
    late = x.where(F.col("story_time") < F.col("prior_max") - F.expr("INTERVAL 24 HOURS"))
    return late.select(
        *KEY,
        "story_time",
        "prior_max",
        ((F.unix_micros("prior_max") - F.unix_micros("story_time")) / F.lit(3_600_000_000.0)).alias(
            "lag_hours"
        ),
    )


def duplicate_articles(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Articles whose title and body equal another article's, with the group's first key.

    Groups are found with an aggregation (partial counts absorb a very common
    text) and joined back; adaptive skew handling splits a large group's rows.
    """
    a = article_table(spark, tables_dir, block_lines).select(*KEY, "title", "body")
    groups = (
        a.groupBy("title", "body")
        .agg(F.count("*").alias("copies"), F.min(F.struct(*KEY)).alias("first"))
        .where(F.col("copies") > 1)
    )
    return a.join(groups, ["title", "body"]).select(
        *KEY,
        F.col("first.source_file").alias("first_file"),
        F.col("first.news_no").alias("first_news_no"),
        "copies",
    )


def article_length_stats(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Per file: articles and body length minimum, maximum, mean and lower median."""
    a = article_table(spark, tables_dir, block_lines).select(
        "source_file", F.length("body").cast("bigint").alias("len")
    )
    return a.groupBy("source_file").agg(
        F.count("*").alias("articles"),
        F.min("len").alias("min_len"),
        F.max("len").alias("max_len"),
        F.avg("len").alias("avg_len"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY len)").cast("bigint").alias("median_len"),
    )


def daily_story_volume(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Records per topic and day, with the topic's total over the trailing seven days."""
    meta = article_metadata(spark, tables_dir, block_lines).where(F.col("story_time").isNotNull())
    t = meta.select(
        utc_date("story_time").alias("day"), F.explode(F.array_distinct("topics")).alias("topic")
    )
    daily = t.groupBy("topic", "day").agg(F.count("*").alias("records"))
    w = (
        Window.partitionBy("topic")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    return daily.select("topic", "day", "records", F.sum("records").over(w).alias("records_7d"))


def encoding_issues(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Titles and bodies holding U+FFFD or other characters beyond ASCII."""
    rec = art.with_fields(_closed(spark, tables_dir, block_lines))
    fields = rec.select(
        *KEY,
        F.explode(
            F.array(
                F.struct(F.lit("title").alias("field"), F.col("title").alias("value")),
                F.struct(F.lit("body").alias("field"), F.col("body").alias("value")),
            )
        ).alias("f"),
    ).select(*KEY, "f.field", "f.value")
    non_ascii = F.length("value") - F.length(F.regexp_replace("value", r"[^\x00-\x7F]", ""))
    x = fields.withColumn("chars", non_ascii.cast("bigint")).where(F.col("chars") > 0)
    return x.select(
        *KEY,
        "field",
        F.when(F.col("value").contains("�"), "replacement_char")
        .otherwise("non_ascii")
        .alias("issue"),
        "chars",
    )


#: An encoded character entity: named (``&amp;``), decimal (``&#3;``) or hex (``&#x1F;``).
ENTITY_PATTERN = r"&(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);"


def encoded_entities(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """Character entities left encoded in article titles and bodies, per file.

    Articles keep entities as written, so a downstream consumer that renders
    text needs to know which ones occur and how often. One row per
    (source_file, entity): occurrences over titles and bodies, and the number
    of articles holding it.
    """
    a = article_table(spark, tables_dir, block_lines)
    found = a.select(
        *KEY,
        F.explode(
            F.concat(
                F.regexp_extract_all("title", F.lit(ENTITY_PATTERN), 0),
                F.regexp_extract_all("body", F.lit(ENTITY_PATTERN), 0),
            )
        ).alias("entity"),
    )
    per_article = found.groupBy(*KEY, "entity").agg(F.count("*").alias("_n"))
    return per_article.groupBy("source_file", "entity").agg(
        F.sum("_n").cast("bigint").alias("occurrences"), F.count("*").alias("articles")
    )


def archive_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw archive file: rows, distinct lines, repeats, CRLF lines, openers, closers."""
    raw = tables.wire_lines(spark, tables_dir)
    per_row = raw.select(
        "file_name",
        "line_no",
        F.col("line").endswith("\r").alias("crlf"),
        (F.size(F.split("line", "<STORY", -1)) - 1).alias("openers"),
        (F.size(F.split("line", "</STORY>", -1)) - 1).alias("closers"),
        F.length("line").alias("chars"),
        F.col("line").startswith("<!DOCTYPE").alias("doctype"),
    )
    per_line = per_row.groupBy("file_name", "line_no").agg(
        F.count("*").alias("copies"),
        F.first("crlf").alias("crlf"),
        F.first("openers").alias("openers"),
        F.first("closers").alias("closers"),
        F.first("chars").alias("chars"),
        F.first("doctype").alias("doctype"),
    )
    return per_line.groupBy(F.col("file_name").alias("source_file")).agg(
        F.sum("copies").cast("bigint").alias("line_rows"),
        F.count("*").alias("lines"),
        (F.sum("copies") - F.count("*")).cast("bigint").alias("repeated_rows"),
        F.count_if("crlf").alias("crlf_lines"),
        F.sum("openers").cast("bigint").alias("openers"),
        F.sum("closers").cast("bigint").alias("closers"),
        F.max("chars").cast("bigint").alias("max_line_chars"),
        F.min_by("doctype", "line_no").alias("has_preamble"),
    )


# --- Reference SQL (DuckDB) --------------------------------------------------
# Whole-file versions of the jobs above, used by the tests: each file is
# rebuilt as one string and cut at every opener, which is exact but only
# practical on small tables.

#: Common table expressions: distinct lines, whole files, both framings.
ARCHIVE_FRAMES_SQL = r"""
lines AS (
  SELECT DISTINCT file_name, line_no,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
  FROM wire_lines),
files AS (
  SELECT file_name,
         string_agg(line, chr(10) ORDER BY line_no) AS nl_text,
         string_agg(line, '' ORDER BY line_no) AS glued_text
  FROM lines GROUP BY file_name),
nl_pieces AS (
  SELECT file_name, generate_subscripts(string_split(nl_text, '<STORY'), 1) - 1 AS news_no,
         unnest(string_split(nl_text, '<STORY')) AS piece
  FROM files),
closed_records AS (
  SELECT file_name AS source_file, CAST(news_no AS INTEGER) AS news_no,
         CASE WHEN strpos(t, '</STORY>') > 0 THEN left(t, strpos(t, '</STORY>') + 7) ELSE t END AS record,
         strpos(t, '</STORY>') > 0 AS closed
  FROM (SELECT file_name, news_no, '<STORY' || piece AS t FROM nl_pieces WHERE news_no > 0)),
glued_pieces AS (
  SELECT file_name, generate_subscripts(string_split(glued_text, '<STORY'), 1) - 1 AS news_no,
         unnest(string_split(glued_text, '<STORY')) AS piece
  FROM files),
open_records AS (
  SELECT file_name AS source_file, CAST(news_no AS INTEGER) AS news_no, piece AS record
  FROM glued_pieces WHERE news_no > 0)
"""


def tag_sql(text: str, tag: str) -> str:
    """DuckDB expression for the stripped text between the first <TAG> and </TAG>."""
    o, c = f"<{tag}>", f"</{tag}>"
    a, b = f"strpos({text}, '{o}')", f"strpos({text}, '{c}')"
    inner = f"substr({text}, {a} + {len(o)}, {b} - {a} - {len(o)})"
    return (
        f"CASE WHEN {a} > 0 AND {b} > {a} THEN "
        rf"regexp_replace({inner}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') END"
    )


#: Closed records with title, body and status.
RECORD_STATUS_SQL = f"""
status AS (
  SELECT source_file, news_no, closed, title, body,
         CASE WHEN NOT closed THEN 'unclosed_record'
              WHEN title IS NULL THEN 'missing_title'
              WHEN body IS NULL THEN 'missing_body' ELSE 'ok' END AS status
  FROM (SELECT *, {tag_sql('record', 'TITLE')} AS title, {tag_sql('record', 'BODY')} AS body
        FROM closed_records))
"""

SCAN_CLOSED_RECORDS_SQL = f"WITH {ARCHIVE_FRAMES_SQL} SELECT * FROM closed_records"
SCAN_OPEN_RECORDS_SQL = f"WITH {ARCHIVE_FRAMES_SQL} SELECT * FROM open_records"
EXTRACT_FIELDS_SQL = (
    f"WITH {ARCHIVE_FRAMES_SQL}, {RECORD_STATUS_SQL} SELECT source_file, news_no, title, body FROM status"
)
REJECTED_RECORDS_SQL = (
    f"WITH {ARCHIVE_FRAMES_SQL}, {RECORD_STATUS_SQL} "
    "SELECT source_file, news_no, status, title FROM status WHERE status <> 'ok'"
)
MISSING_BODY_REPORT_SQL = (
    f"WITH {ARCHIVE_FRAMES_SQL}, {RECORD_STATUS_SQL} SELECT source_file, news_no, title FROM status "
    "WHERE closed AND title IS NOT NULL AND body IS NULL"
)
RECORD_STATUS_SUMMARY_SQL = (
    f"WITH {ARCHIVE_FRAMES_SQL}, {RECORD_STATUS_SQL} "
    "SELECT source_file, status, count(*)::BIGINT AS records FROM status GROUP BY source_file, status "
    "UNION ALL SELECT NULL, status, count(*)::BIGINT FROM status GROUP BY status"
)
ARTICLE_INGEST_SQL = (
    f"WITH {ARCHIVE_FRAMES_SQL}, {RECORD_STATUS_SQL} "
    "SELECT source_file, news_no, title, body FROM status WHERE status = 'ok'"
)
#: Story id, split, topics and places of each closed-framing record.
RECORD_META_SQL = r"""
meta AS (
  SELECT source_file, news_no, closed, record,
    CASE WHEN regexp_matches(split_part(record, '>', 1), '\bNEWID="[0-9]+"')
         THEN TRY_CAST(regexp_extract(split_part(record, '>', 1), '\bNEWID="([0-9]+)"', 1) AS BIGINT) END AS newid,
    CASE WHEN regexp_matches(split_part(record, '>', 1), '\bSPLIT="[^"]*"')
         THEN regexp_extract(split_part(record, '>', 1), '\bSPLIT="([^"]*)"', 1) END AS split,
    CASE WHEN strpos(record, '<TOPICS>') > 0 AND strpos(record, '</TOPICS>') > strpos(record, '<TOPICS>')
         THEN regexp_extract_all(substr(record, strpos(record, '<TOPICS>') + 8,
              strpos(record, '</TOPICS>') - strpos(record, '<TOPICS>') - 8), '(?s)<D>(.*?)</D>', 1)
         ELSE []::VARCHAR[] END AS topics
  FROM closed_records)
"""
TOPIC_COUNTS_SQL = (
    f"WITH {ARCHIVE_FRAMES_SQL}, {RECORD_META_SQL} "
    "SELECT topic, count(*)::BIGINT AS records, count(*) FILTER (WHERE split = 'TRAIN')::BIGINT AS train, "
    "count(*) FILTER (WHERE split = 'TEST')::BIGINT AS test "
    "FROM (SELECT DISTINCT source_file, news_no, split, unnest(topics) AS topic FROM meta) GROUP BY topic"
)
DUPLICATE_NEWIDS_SQL = (
    f"WITH {ARCHIVE_FRAMES_SQL}, {RECORD_META_SQL} "
    "SELECT newid, count(*)::BIGINT AS records, count(DISTINCT source_file)::BIGINT AS files "
    "FROM meta WHERE newid IS NOT NULL GROUP BY newid HAVING count(*) > 1"
)
DUPLICATE_ARTICLES_SQL = (
    f"WITH {ARCHIVE_FRAMES_SQL}, {RECORD_STATUS_SQL}, "
    "a AS (SELECT source_file, news_no, title, body FROM status WHERE status = 'ok') "
    "SELECT source_file, news_no, "
    "first_value(source_file) OVER g AS first_file, first_value(news_no) OVER g AS first_news_no, "
    "(count(*) OVER (PARTITION BY title, body))::BIGINT AS copies FROM a "
    "WINDOW g AS (PARTITION BY title, body ORDER BY source_file, news_no "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) QUALIFY copies > 1"
)
ARTICLE_LENGTH_STATS_SQL = (
    f"WITH {ARCHIVE_FRAMES_SQL}, {RECORD_STATUS_SQL} "
    "SELECT source_file, count(*)::BIGINT AS articles, min(length(body))::BIGINT AS min_len, "
    "max(length(body))::BIGINT AS max_len, avg(length(body)) AS avg_len, "
    "quantile_disc(length(body), 0.5)::BIGINT AS median_len FROM status WHERE status = 'ok' GROUP BY source_file"
)
ENCODING_ISSUES_SQL = (
    f"WITH {ARCHIVE_FRAMES_SQL}, {RECORD_STATUS_SQL}, "
    "f AS (SELECT source_file, news_no, 'title' AS field, title AS value FROM status "
    "UNION ALL SELECT source_file, news_no, 'body', body FROM status) "
    "SELECT source_file, news_no, field, "
    "CASE WHEN strpos(value, chr(65533)) > 0 THEN 'replacement_char' ELSE 'non_ascii' END AS issue, "
    "(length(value) - length(regexp_replace(value, '[^\\x00-\\x7F]', '', 'g')))::BIGINT AS chars "
    "FROM f WHERE regexp_matches(value, '[^\\x00-\\x7F]')"
)
ARCHIVE_FILE_INVENTORY_SQL = r"""
WITH d AS (SELECT DISTINCT file_name, line_no, line FROM wire_lines)
SELECT file_name AS source_file,
  (SELECT count(*) FROM wire_lines w WHERE w.file_name = d.file_name)::BIGINT AS line_rows,
  count(*)::BIGINT AS lines,
  ((SELECT count(*) FROM wire_lines w WHERE w.file_name = d.file_name) - count(*))::BIGINT AS repeated_rows,
  count(*) FILTER (WHERE suffix(line, chr(13)))::BIGINT AS crlf_lines,
  sum(len(string_split(line, '<STORY')) - 1)::BIGINT AS openers,
  sum(len(string_split(line, '</STORY>')) - 1)::BIGINT AS closers,
  max(length(line))::BIGINT AS max_line_chars,
  arg_min(starts_with(line, '<!DOCTYPE'), line_no) AS has_preamble
FROM d GROUP BY file_name
"""


def story_time_sql(text: str) -> str:
    """DuckDB expression: UTC timestamp of the stripped text between <DATE> and </DATE>."""
    d = tag_sql(text, "DATE")
    pat = r"^(\d{1,2})-([A-Z]{3})-(\d{4}) (\d{1,2}):(\d{2}):(\d{2})\.(\d{2})$"
    months = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"
    parts = f"regexp_extract({d}, '{pat}', ['d','m','y','hh','mi','ss','cc'])"
    return (
        f"CASE WHEN regexp_matches({d}, '{pat}') AND list_position({months}, {parts}.m) > 0 THEN "
        f"try_strptime(printf('%s-%02d-%02d %02d:%s:%s.%s', {parts}.y, list_position({months}, {parts}.m), "
        f"CAST({parts}.d AS INTEGER), CAST({parts}.hh AS INTEGER), {parts}.mi, {parts}.ss, {parts}.cc), "
        "'%Y-%m-%d %H:%M:%S.%f') END"
    )


#: Closed records with status and metadata.
RECORD_FULL_SQL = f"""
full_records AS (
  SELECT s.*, m.newid, m.split, m.topics,
         {story_time_sql('c.record')} AS story_time,
         CASE WHEN strpos(c.record, '<PLACES>') > 0 AND strpos(c.record, '</PLACES>') > strpos(c.record, '<PLACES>')
              THEN regexp_extract_all(substr(c.record, strpos(c.record, '<PLACES>') + 8,
                   strpos(c.record, '</PLACES>') - strpos(c.record, '<PLACES>') - 8), '(?s)<D>(.*?)</D>', 1)
              ELSE []::VARCHAR[] END AS places
  FROM status s JOIN meta m USING (source_file, news_no) JOIN closed_records c USING (source_file, news_no))
"""
_FULL = f"WITH {ARCHIVE_FRAMES_SQL}, {RECORD_STATUS_SQL}, {RECORD_META_SQL}, {RECORD_FULL_SQL}"
ARTICLE_METADATA_SQL = (
    f"{_FULL} SELECT source_file, news_no, newid, split, story_time, topics, places, closed FROM full_records"
)
LATEST_STORY_VERSION_SQL = (
    f"{_FULL}, a AS (SELECT * FROM full_records WHERE status = 'ok' AND newid IS NOT NULL) "
    "SELECT newid, arg_max(source_file, (story_time IS NOT NULL, story_time, source_file, news_no)) AS source_file, "
    "arg_max(news_no, (story_time IS NOT NULL, story_time, source_file, news_no)) AS news_no, "
    "max(story_time) AS story_time, "
    "arg_max(title, (story_time IS NOT NULL, story_time, source_file, news_no)) AS title, "
    "arg_max(body, (story_time IS NOT NULL, story_time, source_file, news_no)) AS body, "
    "count(*)::BIGINT AS versions FROM a GROUP BY newid"
)
LATE_RECORDS_SQL = (
    f"{_FULL}, t AS (SELECT source_file, news_no, story_time, max(story_time) OVER (PARTITION BY source_file "
    "ORDER BY news_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max "
    "FROM full_records WHERE story_time IS NOT NULL) "
    "SELECT source_file, news_no, story_time, prior_max, "
    "epoch_us(prior_max - story_time) / 3600000000.0 AS lag_hours FROM t "
    "WHERE story_time < prior_max - INTERVAL 24 HOURS"
)
DAILY_STORY_VOLUME_SQL = (
    f"{_FULL}, d AS (SELECT DISTINCT source_file, news_no, CAST(story_time AS DATE) AS day, unnest(topics) AS topic "
    "FROM full_records WHERE story_time IS NOT NULL), c AS (SELECT topic, day, count(*)::BIGINT AS records FROM d GROUP BY ALL) "
    "SELECT topic, day, records, (sum(records) OVER (PARTITION BY topic ORDER BY day "
    "RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::BIGINT AS records_7d FROM c"
)
ENCODED_ENTITIES_SQL = (
    f"WITH {ARCHIVE_FRAMES_SQL}, {RECORD_STATUS_SQL}, "
    "e AS (SELECT source_file, news_no, unnest(list_concat("
    "regexp_extract_all(title, '&(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);', 0), "
    "regexp_extract_all(body, '&(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);', 0))) AS entity "
    "FROM status WHERE status = 'ok') "
    "SELECT source_file, entity, count(*)::BIGINT AS occurrences, count(DISTINCT news_no)::BIGINT AS articles "
    "FROM e GROUP BY source_file, entity"
)
