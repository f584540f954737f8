"""Recovery of articles from records that the ingest refuses.

The ingest wants exact tags. Here title and body are read again from refused
records, tolerating tags in another case, tags with attributes and missing
closing tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.functions.text import strip_low
from wirelens.operators import articles as art
from wirelens.operators.framing import closed_records
from wirelens.operators.ordered import DEFAULT_BLOCK_LINES
from wirelens.plans.archive import KEY
from wirelens.session import job_dir
from wirelens.sinks import versioned
from wirelens.sources import tables

#: Where a record ends up: accepted as it is, repaired, or still without title or body.
ACCEPTED, REPAIRED, QUARANTINED = "accepted", "repaired", "quarantined"
RECORDS = "source_file string, news_no int, status string, title string, body string, cut_short boolean, outcome string"


def tolerant_field(text: Column | str, tag: str) -> tuple[Column, Column]:
    """A field's value, and whether its closing tag is missing; both null if the field never opens.

    The field opens at the first ``<tag>`` in any case, with or without
    attributes. Without a closing tag it ends before the next ``<``.
    """
    rest = F.get(F.split(text, rf"(?i)<{tag}(?:[ \t\n\x0B\f\r][^>]*)?>", 2), F.lit(1))
    closed = F.split(rest, f"(?i)</{tag}>", 2)
    cut_short = F.size(closed) < 2
    value = F.when(cut_short, F.substring_index(rest, "<", 1)).otherwise(closed[0])
    return F.when(rest.isNotNull(), strip_low(value)), F.when(rest.isNotNull(), cut_short)


def repair_records(records: DataFrame) -> DataFrame:
    """Framed records with ``status, title, body, cut_short, outcome``; accepted ones keep the fields they have."""
    (title, title_cut), (body, body_cut) = (tolerant_field("record", tag) for tag in ("TITLE", "BODY"))
    accepted = F.col("status") == art.OK
    read = art.with_status(records).select(
        *KEY, "status",
        F.when(accepted, F.col("title")).otherwise(title).alias("title"),
        F.when(accepted, F.col("body")).otherwise(body).alias("body"),
        (~accepted & (F.coalesce(title_cut, F.lit(False)) | F.coalesce(body_cut, F.lit(False)))).alias("cut_short"),
    )
    whole = F.col("title").isNotNull() & F.col("body").isNotNull()
    return read.withColumn("outcome", F.when(F.col("status") == art.OK, ACCEPTED).when(whole, REPAIRED).otherwise(QUARANTINED))


def ingest_with_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None, block_lines: int = DEFAULT_BLOCK_LINES) -> str:
    """Publish the archive's records, repaired where possible, in one write with a folder for each outcome.

    Repaired articles stand among the others under their own key. A rerun
    commits a new version of the whole table, so no article is added twice.
    Returns the table's path.
    """
    path = f"{out_dir or job_dir(spark, 'repaired_ingest')}/records"
    versioned.write_table(repair_records(closed_records(tables.wire_lines(spark, tables_dir), block_lines)), path, folders_by="outcome")
    return path


def repaired_ingest(spark: SparkSession, path: str, *outcomes: str) -> DataFrame:
    """Published records with these outcomes; only their folders are read. Articles are those accepted or repaired."""
    return versioned.read_table(spark, path, schema=RECORDS).where(F.col("outcome").isin(*outcomes))


def rejected_record_repair(spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """What could be recovered from each record that the ingest refuses."""
    refused = repaired_ingest(spark, ingest_with_repair(spark, tables_dir, block_lines=block_lines), REPAIRED, QUARANTINED)
    return refused.select(*KEY, "status", (F.col("outcome") == REPAIRED).alias("repaired"), "title", "body", "cut_short")
