"""Checks of record headers: attributes, datelines and story ids, in archive and live feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.functions.text import between_first, codes, numeric_attribute, strip_low
from wirelens.operators.framing import OPENER, closed_records
from wirelens.operators.joins import join_lookup
from wirelens.operators.ordered import DEFAULT_BLOCK_LINES
from wirelens.plans.archive import ARCHIVE_FRAMES_SQL, tag_sql
from wirelens.sources import tables
from wirelens.streaming.feed import first_deliveries

KEY = ["source_file", "news_no"]
_ATTRIBUTE = r'([^ \t\n\x0B\f\r="]+)="([^"]*)"'


def _from_opener(payload: str = "payload") -> Column:
    """The payload from its first opener on."""
    return F.col(payload).substr(F.instr(payload, OPENER), F.length(payload))


def opener_attributes(record: Column) -> Column:
    """Map of the ``NAME="VALUE"`` pairs in the opening tag of a text that starts with one.

    The first value of a repeated name counts. Null if the tag does not end
    before the next opener.
    """
    own = F.substring_index(record.substr(F.lit(len(OPENER) + 1), F.length(record)), OPENER, 1)
    tag = F.when(own.contains(">"), F.substring_index(own, ">", 1))
    names, values = (F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), F.lit(i)) for i in (1, 2))
    pairs = F.zip_with(names, values, lambda name, value: F.struct(name.alias("name"), value.alias("value")))
    return F.map_from_entries(F.filter(pairs, lambda pair, i: F.array_position(names, pair["name"]) == i + 1))


def record_attributes(spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Attributes of every opening tag: of each archive record, and of each feed message's first one.

    Archive rows have no ``msg_id``; feed rows have no ``source_file`` and ``news_no``.
    """
    archive = closed_records(tables.wire_lines(spark, tables_dir), block_lines).select(
        *KEY, F.lit(None).cast("bigint").alias("msg_id"), opener_attributes(F.col("record")).alias("attributes")
    )
    messages = first_deliveries(tables.read_table(spark, tables_dir, tables.WIRE_FEED)).where(F.col("payload").contains(OPENER))
    return archive.unionByName(
        messages.select(
            F.lit(None).cast("string").alias("source_file"),
            F.lit(None).cast("int").alias("news_no"),
            "msg_id",
            opener_attributes(_from_opener()).alias("attributes"),
        )
    )


def dateline_places(spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Each record's dateline town, the places where a gazetteer puts it, and the record's own place codes.

    ``result`` is ``match`` if a code is among the expected places, else what
    is missing (``no_dateline``, ``unknown_town``, ``no_places``) or ``mismatch``.
    """
    records = closed_records(tables.wire_lines(spark, tables_dir), block_lines)
    dateline = between_first("record", "<DATELINE>", "</DATELINE>", strip=False)
    town = F.when(dateline.contains(","), F.nullif(strip_low(F.substring_index(dateline, ",", 1)), F.lit("")))
    records = records.select(*KEY, town.alias("town"), codes("record", "PLACES").alias("places")).withColumn("_town", F.lower("town"))
    gazetteer = tables.read_table(spark, tables_dir, "gazetteer", "city", "place")
    known = gazetteer.groupBy(F.lower(strip_low("city")).alias("_town")).agg(F.array_sort(F.collect_set("place")).alias("_expected"))
    expected = F.coalesce("_expected", F.array().cast("array<string>"))
    result = (
        F.when(F.col("town").isNull(), "no_dateline")
        .when(F.size("expected") == 0, "unknown_town")
        .when(F.size("places") == 0, "no_places")
        .when(F.arrays_overlap("expected", "places"), "match")
        .otherwise("mismatch")
    )
    found = join_lookup(records, known, "_town", "left").withColumn("expected", expected)
    return found.select(*KEY, "town", "expected", "places", result.alias("result"))


def feed_archive_reconciliation(spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Story ids that only the live feed or only the archive holds, with the channels or files holding them.

    The archive is the backfilled and the filed stories. Ids that are not
    numbers cannot be compared and are left out.
    """
    newid = lambda text: numeric_attribute(text, "NEWID").alias("newid")
    filed = tables.read_table(spark, tables_dir, "filed_lines", "file_name", "line_no", "line")
    sides = [
        closed_records(lines, block_lines).select(newid("record"), F.lit("archive").alias("side"), F.col("source_file").alias("source"))
        for lines in (tables.wire_lines(spark, tables_dir), filed)
    ]
    feed = tables.read_table(spark, tables_dir, tables.WIRE_FEED, "channel", "payload").where(F.col("payload").contains(OPENER))
    sides.append(feed.select(newid(_from_opener()), F.lit("feed").alias("side"), F.col("channel").alias("source")))
    stories = sides[0].unionByName(sides[1]).unionByName(sides[2]).where("newid is not null")
    found = stories.groupBy("newid").agg(
        F.min("side").alias("seen_in"), F.max("side").alias("_other"), F.array_sort(F.collect_set("source")).alias("sources")
    )
    return found.where("seen_in = _other").select("newid", "seen_in", "sources")


# --- Reference SQL (DuckDB) --------------------------------------------------

_DATELINE = "substr(record, strpos(record, '<DATELINE>') + 10, strpos(record, '</DATELINE>') - strpos(record, '<DATELINE>') - 10)"
_PLACES = "substr(record, strpos(record, '<PLACES>') + 8, strpos(record, '</PLACES>') - strpos(record, '<PLACES>') - 8)"
DATELINE_PLACES_SQL = rf"""
WITH {ARCHIVE_FRAMES_SQL},
found AS (
  SELECT source_file, news_no,
    CASE WHEN {tag_sql('record', 'DATELINE')} IS NOT NULL AND contains({_DATELINE}, ',')
         THEN nullif(regexp_replace(split_part({_DATELINE}, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') END AS town,
    CASE WHEN {tag_sql('record', 'PLACES')} IS NOT NULL
         THEN regexp_extract_all({_PLACES}, '(?s)<D>(.*?)</D>', 1) ELSE []::VARCHAR[] END AS places
  FROM closed_records),
known AS (
  SELECT lower(regexp_replace(city, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS city, list_sort(list(DISTINCT place)) AS expected
  FROM gazetteer GROUP BY ALL),
j AS (
  SELECT source_file, news_no, town, coalesce(expected, []::VARCHAR[]) AS expected, places
  FROM found LEFT JOIN known ON lower(town) = city)
SELECT *, CASE WHEN town IS NULL THEN 'no_dateline' WHEN len(expected) = 0 THEN 'unknown_town'
               WHEN len(places) = 0 THEN 'no_places' WHEN list_has_any(expected, places) THEN 'match' ELSE 'mismatch' END AS result
FROM j
"""
FEED_ARCHIVE_RECONCILIATION_SQL = r"""
WITH lines AS (
  SELECT DISTINCT 1 AS t, file_name, line_no, line FROM wire_lines
  UNION ALL SELECT DISTINCT 2, file_name, line_no, line FROM filed_lines),
files AS (SELECT file_name, string_agg(rtrim(line, chr(13)), chr(10) ORDER BY line_no) AS content FROM lines GROUP BY t, file_name),
openers AS (
  SELECT 'archive' AS side, file_name AS source, unnest(string_split(content, '<STORY')[2:]) AS record FROM files
  UNION ALL SELECT 'feed', channel, string_split(payload, '<STORY')[2] FROM wire_feed WHERE contains(payload, '<STORY')),
ids AS (
  SELECT side, source, TRY_CAST(nullif(regexp_extract(split_part(record, '>', 1), '\bNEWID="([0-9]+)"', 1), '') AS BIGINT) AS newid
  FROM openers)
SELECT newid, min(side) AS seen_in, list_sort(list(DISTINCT source)) AS sources
FROM ids WHERE newid IS NOT NULL GROUP BY newid HAVING min(side) = max(side)
"""
