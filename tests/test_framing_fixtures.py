"""Framing, fields and word gluing on small archives built by the tests.

The archive text below is made up for the tests. Each case is run with
several block sizes, down to one line per block, so that records, titles and
glued words cross block boundaries.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wirelens.operators import articles as art
from wirelens.operators import words as wd
from wirelens.operators.framing import closed_records, open_records

BLOCKS = [1, 2, 3, 1 << 16]


def lines_df(spark, files: dict[str, list[str]], repeat: dict[str, list[int]] | None = None):
    rows = []
    for name, lines in files.items():
        for i, line in enumerate(lines, start=1):
            rows.append((name, i * 10, line))  # gaps between line numbers
            if repeat and i in repeat.get(name, []):
                rows.append((name, i * 10, line))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


A = [
    '<!DOCTYPE wire SYSTEM "wire.dtd">',
    '<STORY NEWID="1">',
    "<TITLE>ACME &lt;ACM> POSTS STRONG, STRONG GAIN</TITLE>",
    "<BODY> Profit rose 5 pct in the U.S.",
    "market, a record. </BODY>",
    "</STORY>",
    '<STORY NEWID="2">',
    "<TITLE>WEAK DEMAND BRINGS LOSS</TITLE>",
    "</STORY>",
    '<STORY NEWID="3">',
    "<BODY>No headline here.</BODY>",
    "</STORY>",
    '<STORY NEWID="4">',
    "<TITLE> </TITLE><BODY></BODY>",
    "</STORY>",
    '<STORY NEWID="5">',
    "<TITLE>GOOD",
    "YEAR FOR WELL-KNOWN BANK</TITLE><BODY>Profit held.</BODY>",
    "</STORY>",
]
B = [
    '<STORY NEWID="6">',
    "<TITLE>GAIN OFFSETS LOSS - 1987</TITLE><BODY>Lean year.</BODY>",
    "</STORY>",
    '<STORY NEWID="7">',
    "<TITLE>BEST LEAN QUARTER</TITLE><BODY>Cut off</BODY>",
]
# Two records on one line, a stray second closer, attribute and lower-case tags,
# and CRLF endings.
C = [
    '<STORY NEWID="8"><TITLE>ONE</TITLE><BODY>a</BODY></STORY><STORY NEWID="9"><TITLE>TWO</TITLE><BODY>b</BODY></STORY>\r',
    "</STORY>\r",
    '<STORY NEWID="10"><TITLE LANG="en">x</TITLE><body>y</body></STORY>\r',
    '<STORY NEWID="11"></TITLE>x<TITLE>y</TITLE><BODY>\tz\n</BODY></STORY>\r',
]


@pytest.mark.parametrize("block", BLOCKS)
def test_statuses_and_fields(spark, block):
    df = lines_df(spark, {"a": A, "b": B, "c": C}, repeat={"a": [3, 4]})
    got = {
        (r.source_file, r.news_no): (r.title, r.body, r.status)
        for r in art.with_status(closed_records(df, block)).collect()
    }
    assert got == {
        ("a", 1): ("ACME &lt;ACM> POSTS STRONG, STRONG GAIN", "Profit rose 5 pct in the U.S.\nmarket, a record.", "ok"),
        ("a", 2): ("WEAK DEMAND BRINGS LOSS", None, "missing_body"),
        ("a", 3): (None, "No headline here.", "missing_title"),
        ("a", 4): ("", "", "ok"),
        ("a", 5): ("GOOD\nYEAR FOR WELL-KNOWN BANK", "Profit held.", "ok"),
        ("b", 1): ("GAIN OFFSETS LOSS - 1987", "Lean year.", "ok"),
        ("b", 2): ("BEST LEAN QUARTER", "Cut off", "unclosed_record"),
        ("c", 1): ("ONE", "a", "ok"),
        ("c", 2): ("TWO", "b", "ok"),
        ("c", 3): (None, None, "missing_title"),
        ("c", 4): (None, "z", "missing_title"),
    }


@pytest.mark.parametrize("block", BLOCKS)
def test_closed_record_text(spark, block):
    df = lines_df(spark, {"b": B, "c": C})
    rec = {(r.source_file, r.news_no): (r.record, r.closed) for r in closed_records(df, block).collect()}
    assert rec[("b", 1)] == ("\n".join(B[:3]), True)
    # Unclosed: runs to the end of the file.
    assert rec[("b", 2)] == ("\n".join(B[3:]), False)
    # CR is dropped; a record ends at its first closer even on a shared line.
    assert rec[("c", 1)] == ('<STORY NEWID="8"><TITLE>ONE</TITLE><BODY>a</BODY></STORY>', True)


@pytest.mark.parametrize("block", BLOCKS)
def test_open_records_glue_lines(spark, block):
    df = lines_df(spark, {"a": A})
    rec = {r.news_no: r.record for r in open_records(df, block).collect()}
    assert sorted(rec) == [1, 2, 3, 4, 5]
    assert rec[5] == ' NEWID="5"><TITLE>GOODYEAR FOR WELL-KNOWN BANK</TITLE><BODY>Profit held.</BODY></STORY>'


def test_crlf_same_as_lf(spark):
    lf = lines_df(spark, {"a": A})
    crlf = lines_df(spark, {"a": [line + "\r" for line in A]})
    assert sorted(closed_records(lf, 2).collect()) == sorted(closed_records(crlf, 2).collect())


def _words(spark, text_lines, block):
    df = lines_df(spark, {"f": text_lines})
    rows = wd.raw_words(df, block).orderBy("block", "pos").select("word").collect()
    return [r.word for r in rows]


@pytest.mark.parametrize("block", BLOCKS)
def test_words_glue_across_lines(spark, block):
    text = [
        "The <B>Oil</B> price rose 5 pct in the U.S.",
        "market, a &lt;OPEC> oil price &amp; oil glut",
    ]
    assert _words(spark, text, block) == [
        "the", "boilb", "price", "rose", "pct", "in", "the", "usmarket", "opec", "oil", "price", "amp", "oil", "glut",
    ]


@pytest.mark.parametrize("block", BLOCKS)
def test_words_glue_through_lines_without_spaces(spark, block):
    # Lines with no space join their neighbours into one word; '' and digit-only
    # lines vanish entirely; "&lt;" split over two lines is not removed, and the
    # single letters "x" and "y" on either side of a break become one word.
    text = ["alpha be", "ta", "", "12345", "gam&l", "t;ma x", "y delta"]
    assert _words(spark, text, block) == ["alpha", "betagamltma", "xy", "delta"]


def test_word_counts_on_stop_word_only_text(spark):
    df = lines_df(spark, {"f": ["the and a"]})
    stop = spark.createDataFrame([("the",), ("and",)], "word string")
    stats = wd.statistics(wd.counts(wd.kept_words(df, stop))).collect()[0]
    assert tuple(stats) == (0, 0, None, None, None, None)


def test_statistics_fixture(spark):
    df = lines_df(spark, {"f": ["The <B>Oil</B> price rose 5 pct in the U.S.", "market, a &lt;OPEC> oil price &amp; oil glut"]})
    stop = spark.createDataFrame([(w,) for w in ["the", "in", "a"]], "word string")
    c = {r.word: r.freq for r in wd.counts(wd.kept_words(df, stop)).collect()}
    assert c == {"oil": 2, "price": 2, "amp": 1, "boilb": 1, "glut": 1, "opec": 1, "pct": 1, "rose": 1, "usmarket": 1}
    s = wd.statistics(wd.counts(wd.kept_words(df, stop))).collect()[0]
    assert tuple(s) == (9, 7, "oil", 2, "amp", 1)


@pytest.mark.parametrize("block", [1, 2, 5])
def test_bigrams_cross_blocks(spark, block):
    df = lines_df(spark, {"f": ["aa bb", "cc", "dd ee", "", "ff"], "g": ["xx yy"]})
    stop = spark.createDataFrame([("zz",)], "word string")
    pairs = sorted(tuple(r) for r in wd.bigrams(wd.kept_words(df, stop, block)).collect())
    # "cc" has no space, so it glues "bb" and "dd"; the empty line glues "ee" and "ff".
    assert pairs == [("aa", "bbccdd"), ("bbccdd", "eeff"), ("xx", "yy")]


def test_headline_tokens_keep_empty_and_single_letters(spark):
    from wirelens.functions.text import headline_tokens

    df = spark.createDataFrame([("GAIN OFFSETS LOSS - 1987 x",)], "t string")
    assert df.select(headline_tokens("t").alias("k")).first().k == ["gain", "offsets", "loss", "", "", "x"]


def test_story_time_parse(spark):
    from wirelens.functions.text import story_time

    df = spark.createDataFrame(
        [("1-MAR-2025 00:03:34.93",), ("31-FEB-2025 00:00:00.00",), ("1-Mar-2025 00:03:34.93",), (None,)],
        "t string",
    )
    got = [r.s for r in df.select(F.date_format(story_time("t"), "yyyy-MM-dd HH:mm:ss.SS").alias("s")).collect()]
    assert got == ["2025-03-01 00:03:34.93", None, None, None]
