"""Opening tags, polarity agreement and word look-ups; the small archives are made up."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from wirelens.plans import bodies, headers

LINES = "file_name string, line_no long, line string"


def test_attributes_of_opening_tags(spark):
    tables = tempfile.mkdtemp(prefix="wirelens-tags-")
    lines = ['x<STORY A="1" a="" A="2"', 'B = "no" C="x y=">text</STORY>', "<STORY>", '<STORY D="cut"', '<STORY E="5>6">']
    spark.createDataFrame([("f", i, line) for i, line in enumerate(lines, 1)], LINES).write.parquet(os.path.join(tables, "wire_lines.parquet"))
    feed = [(1, 2, '<STORY LATE="1">'), (1, 1, 'a <STORY N="1"> <STORY N="2">'), (2, 1, None), (3, 1, "<STORY <STORY>"), (4, 1, "none")]
    feed = spark.createDataFrame(feed, "msg_id long, seq_no long, payload string")
    feed = feed.select("msg_id", F.lit("desk").alias("channel"), "seq_no", F.timestamp_seconds("seq_no").alias("received_at"), "payload")
    feed.write.parquet(os.path.join(tables, "wire_feed.parquet"))
    got = {r.news_no or f"m{r.msg_id}": r.attributes for r in headers.record_attributes(spark, tables, block_lines=2).collect()}
    assert got == {1: {"A": "1", "a": "", "C": "x y="}, 2: {}, 3: None, 4: {}, "m1": {"N": "1"}, "m3": None}


def test_title_and_body_polarity(spark):
    tables = tempfile.mkdtemp(prefix="wirelens-polarity-")
    story = "<STORY><TITLE>{}</TITLE><BODY>{}</BODY></STORY>"
    texts = [("good", "bad bad good"), ("good", "bad"), ("plain", "good"), ("", "good")]  # the last has no headline
    rows = [("f", i, story.format(*t)) for i, t in enumerate(texts)] + [("f", 9, "<STORY><TITLE>good</TITLE></STORY>")]
    spark.createDataFrame(rows, LINES).write.parquet(os.path.join(tables, "wire_lines.parquet"))
    words = spark.createDataFrame([("positive", 1, "good"), ("negative", 1, "bad")], "list_name string, line_no long, line string")
    words.write.parquet(os.path.join(tables, "lexicon_lines.parquet"))
    got = {tuple(r) for r in bodies.title_body_polarity_agreement(spark, tables).collect()}
    assert got == {("Positive", "Negative", 2), ("Neutral", "Positive", 1)}


def test_word_positions_shuffle_articles_not_words(spark):
    text = "Oil, oil -- U.S. 5%\tGAS\n\nan oil"
    index = bodies.word_positions(spark.createDataFrame([("f", 1, "A gas", text)], "source_file string, news_no int, title string, body string"))
    got = {(r.word, r.field): r.positions for r in index.collect()}
    assert got == {("a", "title"): [1], ("gas", "title"): [2], ("oil", "body"): [1, 2, 6], ("us", "body"): [3], ("gas", "body"): [4], ("an", "body"): [5]}
    plan = index._jdf.queryExecution().sparkPlan().toString() + index._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(source_file" in plan and "hashpartitioning(word" not in plan


def test_word_index_is_read_by_word(spark, sf01):
    index = bodies.article_word_index(spark, sf01)
    one = index.where("word = 'trade'")
    assert 0 < one.count() < index.count()
    assert "EqualTo(word,trade)" in one._jdf.queryExecution().toString()
