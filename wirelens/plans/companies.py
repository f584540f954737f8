"""Companies that archive stories mark by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.functions.text import strip_low
from wirelens.operators.framing import open_records
from wirelens.operators.ordered import DEFAULT_BLOCK_LINES
from wirelens.plans.archive import ARCHIVE_FRAMES_SQL
from wirelens.session import checkpoint_root
from wirelens.sources import tables


def record_companies(spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """``source_file, news_no, companies``: the distinct names that a record marks as ``&lt;NAME>``."""
    names = F.transform(F.regexp_extract_all("record", F.lit("&lt;([^<>&]+)>"), F.lit(1)), strip_low)
    records = open_records(tables.wire_lines(spark, tables_dir), block_lines)
    return records.select("source_file", "news_no", F.array_distinct(F.array_remove(names, "")).alias("companies")).where(F.size("companies") > 0)


def close_spellings(names: DataFrame) -> DataFrame:
    """``shorter, longer, edits`` for all pairs of distinct strings ``spelling`` with up to one edit in four characters of the shorter.

    So many edits leave one of the parts of the shorter string whole, if it has one
    part more than edits. Strings are joined on these parts, near their place.
    """
    begin, end = "(i * s div (s div 4 + 1))", "((i + 1) * s div (s div 4 + 1))"
    own = f"transform(sequence(0, s div 4), i -> struct(s as size, i as part, substring(spelling, {begin} + 1, {end} - {begin}) as piece))"
    sized = names.withColumn("s", F.length("spelling"))
    shorter = sized.select(F.col("spelling").alias("shorter"), F.explode(F.expr(own)).alias("key"))
    moved = f"transform(sequence(-(s div 4), s div 4), d -> struct(s as size, i as part, substring(spelling, greatest(0, {begin} + d) + 1, {end} - {begin}) as piece))"
    sizes = "filter(sequence(1, length(spelling)), s -> length(spelling) - s <= s div 4)"
    every = f"array_distinct(flatten(flatten(transform({sizes}, s -> transform(sequence(0, s div 4), i -> {moved})))))"
    longer = names.select(F.col("spelling").alias("longer"), F.explode(F.expr(every)).alias("key"))
    once = (F.length("shorter") < F.length("longer")) | (F.col("shorter") < F.col("longer"))
    pairs = shorter.join(longer, "key").where(once).select("shorter", "longer").distinct()
    return pairs.withColumn("edits", F.levenshtein("shorter", "longer")).where(4 * F.col("edits") <= F.length("shorter"))


def company_name_variants(spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Pairs of company names that are probably spellings of one name, the more common one first.

    Case doesn't count as a difference.
    """
    checkpoint_root(spark)
    names = record_companies(spark, tables_dir, block_lines).select(F.explode("companies").alias("name")).groupBy("name").agg(F.count("*").alias("records"))
    names = names.withColumn("spelling", F.lower("name")).checkpoint()
    spellings = names.select("spelling").distinct()
    same = spellings.select(F.col("spelling").alias("shorter"), F.col("spelling").alias("longer"), F.lit(0).alias("edits"))
    side = lambda spelling, s: names.select(F.col("spelling").alias(spelling), F.struct((-F.col("records")).alias("order"), "name", "records").alias(s))
    pairs = close_spellings(spellings).unionByName(same).join(side("shorter", "a"), "shorter").join(side("longer", "b"), "longer")
    # Spellings that differ in case alone meet from both sides.
    pairs = pairs.where((F.col("shorter") != F.col("longer")) | (F.col("a") < F.col("b")))
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return pairs.select(
        first["name"].alias("name"), second["name"].alias("variant"), "edits", first["records"].alias("name_records"), second["records"].alias("variant_records")
    )


# --- Reference SQL (DuckDB) --------------------------------------------------

COMPANY_NAME_VARIANTS_SQL = f"""
WITH {ARCHIVE_FRAMES_SQL},
found AS (SELECT DISTINCT source_file, news_no, trim(unnest(regexp_extract_all(record, '&lt;([^<>&]+)>', 1))) AS name FROM open_records),
names AS (SELECT name, count(*)::BIGINT AS records FROM found WHERE name <> '' GROUP BY name)
SELECT a.name, b.name AS variant, levenshtein(lower(a.name), lower(b.name))::INTEGER AS edits, a.records AS name_records, b.records AS variant_records
FROM names a JOIN names b ON (-a.records, a.name) < (-b.records, b.name)
WHERE 4 * levenshtein(lower(a.name), lower(b.name)) <= least(length(a.name), length(b.name))
"""
