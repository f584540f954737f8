"""Fields, status and metadata of framed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelens.functions.text import (
    between_first,
    codes,
    numeric_attribute,
    attribute,
    story_time,
    tag_field,
)

OK = "ok"
UNCLOSED = "unclosed_record"
MISSING_TITLE = "missing_title"
MISSING_BODY = "missing_body"
#: Status values, in the order their rules apply.
STATUSES = [UNCLOSED, MISSING_TITLE, MISSING_BODY, OK]


def with_fields(records: DataFrame, text: str = "record") -> DataFrame:
    """Add ``title`` and ``body`` (exact-case tags, stripped, null if missing)."""
    return records.withColumn("title", tag_field(text, "TITLE")).withColumn(
        "body", tag_field(text, "BODY")
    )


def status_column(closed: str = "closed") -> F.Column:
    """The first rule that applies: unclosed, no title, no body, else ok."""
    return (
        F.when(~F.col(closed), F.lit(UNCLOSED))
        .when(F.col("title").isNull(), F.lit(MISSING_TITLE))
        .when(F.col("body").isNull(), F.lit(MISSING_BODY))
        .otherwise(F.lit(OK))
    )


def with_status(records: DataFrame) -> DataFrame:
    """Records with ``title``, ``body`` and ``status``."""
    return with_fields(records).withColumn("status", status_column())


def articles(records: DataFrame) -> DataFrame:
    """Ok records only: ``source_file, news_no, title, body``."""
    return (
        with_status(records)
        .where(F.col("status") == OK)
        .select("source_file", "news_no", "title", "body")
    )


def with_metadata(records: DataFrame, text: str = "record") -> DataFrame:
    """Add ``newid``, ``split``, ``story_time``, ``topics`` and ``places``."""
    return records.select(
        "*",
        numeric_attribute(text, "NEWID").alias("newid"),
        attribute(text, "SPLIT").alias("split"),
        story_time(between_first(text, "<DATE>", "</DATE>")).alias("story_time"),
        codes(text, "TOPICS").alias("topics"),
        codes(text, "PLACES").alias("places"),
    )
