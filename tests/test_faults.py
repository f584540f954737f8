"""Inputs that are rare in the tables: part files, very long chains, large ids, empty archives."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from wirelens.functions.text import numeric_attribute
from wirelens.operators.similarity import connected_components
from wirelens.plans import bodies, feed

LINES = "file_name string, line_no bigint, line string"


def test_earlier_arrival_in_a_later_batch_corrects_lateness(spark, sf01):
    tables = tempfile.mkdtemp(prefix="wirelens-late-")
    for name in ("lexicon_lines", "stop_words"):
        spark.read.parquet(os.path.join(sf01, f"{name}.parquet")).write.parquet(os.path.join(tables, f"{name}.parquet"))
    # A made-up story, delivered ten hours late first.
    payload = "<STORY><DATE> 1-MAR-2025 00:00:00.00</DATE><TITLE>GOOD NEWS</TITLE></STORY>"
    counts = []
    for hour in (10, 1):
        row = spark.sql(f"SELECT 1L, 'desk', 1L, TIMESTAMP '2025-03-01 {hour:02}:00:00', '{payload}'").toDF(*"abcde")
        row.toDF("msg_id", "channel", "seq_no", "received_at", "payload").write.mode("append").parquet(os.path.join(tables, "wire_feed.parquet"))
        counts.append((feed.feed_late_messages(spark, tables).count(), feed.feed_polarity_windows(spark, tables).count()))
    assert counts == [(1, 0), (0, 1)]


def test_ids_of_19_digits_are_kept_and_longer_ones_are_null(spark):
    rows = spark.createDataFrame([('<STORY NEWID="1234567890123456789">',), ('<STORY NEWID="99999999999999999999">',)], "r string")
    assert [r[0] for r in rows.select(numeric_attribute("r", "NEWID")).collect()] == [1234567890123456789, None]


def test_long_chain_is_one_component(spark):
    found = connected_components(spark, spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")))
    assert found.count() == 301 and found.select("component").distinct().collect() == [(0,)]


def test_archive_without_articles(spark, sf01):
    tables = tempfile.mkdtemp(prefix="wirelens-empty-")
    lexicon = spark.read.parquet(os.path.join(sf01, "lexicon_lines.parquet"))
    lexicon.write.parquet(os.path.join(tables, "lexicon_lines.parquet"))
    story = "<STORY><TITLE>good news</TITLE></STORY>"  # no body, so no article
    spark.createDataFrame([("a.sgm", 1, story)], LINES).write.parquet(os.path.join(tables, "wire_lines.parquet"))
    assert bodies.article_export_by_day(spark, tables).count() == 0
    shares = bodies.sampled_polarity_share(spark, tables, fraction=0.0).agg(F.sum("est_share")).first()[0]
    assert shares == 1.0
