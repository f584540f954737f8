"""Articles recovered from refused records, against plain Python over the same records."""

from __future__ import annotations

import pytest

from wirelens.plans import archive, repair

LOW = "".join(map(chr, range(0x21)))


def field(text: str, tag: str):
    """Value and whether the closing tag is missing, found by walking over the text."""
    low, at = text.lower(), -1
    while (at := low.find("<" + tag, at + 1)) >= 0:
        start = at + len(tag) + 1
        if text[start : start + 1] == ">" or text[start : start + 1] in tuple(" \t\n\x0b\f\r") and ">" in text[start:]:
            start = text.index(">", start) + 1
            end = low.find(f"</{tag}>", start)
            return text[start : end if end >= 0 else (text + "<").index("<", start)].strip(LOW), end < 0
    return None, False


#: Made-up damaged records.
DAMAGED = [
    "<title>a</TITLE><Body x='1'\n>b &lt;c</bOdY>", "<TITLE>a<BODY>b", "<TITLES>x</TITLES><TITLE >y</TITLE>", "<TITLE a<BODY>b</BODY>", "<TITLE></TITLE><BODY>",
    "</TITLE><TITLE>\n t \t</TITLE>", "", "<TITLE/>a</TITLE><body>b</body><BODY>c</BODY>", "<TITLE >a</TITLE>", "<TITLE>a</TITLE ><BODY>é </BODY>",
]


@pytest.mark.parametrize("tag", ["TITLE", "BODY"])
def test_damaged_fields(spark, tag):
    rows = spark.createDataFrame(list(enumerate(DAMAGED)), "i int, record string")
    value, cut = repair.tolerant_field("record", tag)
    got = {r.i: (r.value, bool(r.cut)) for r in rows.select("i", value.alias("value"), cut.alias("cut")).collect()}
    assert got == {i: field(t, tag.lower()) for i, t in enumerate(DAMAGED)}


def test_every_refused_record_is_read_again(spark, sf01):
    texts = {(r.source_file, r.news_no): r.record for r in archive.scan_closed_records(spark, sf01).collect()}
    want = set()
    for r in archive.rejected_records(spark, sf01).collect():
        (title, title_cut), (body, body_cut) = (field(texts[r.source_file, r.news_no] or "", tag) for tag in ("title", "body"))
        want.add((r.source_file, r.news_no, r.status, title is not None and body is not None, title, body, title_cut or body_cut))
    got = [tuple(r) for r in repair.rejected_record_repair(spark, sf01).collect()]
    assert len(got) == len(want) and set(got) == want and {r[3] for r in got} == {True, False}


def test_a_rerun_adds_no_article_twice(spark, sf01, tmp_path):
    for _ in range(2):
        path = repair.ingest_with_repair(spark, sf01, str(tmp_path))
    keys = [(r.source_file, r.news_no) for r in repair.repaired_ingest(spark, path, repair.ACCEPTED, repair.REPAIRED).collect()]
    accepted = {(r.source_file, r.news_no) for r in archive.article_ingest(spark, sf01).collect()}
    assert len(keys) == len(set(keys)) > len(accepted) and accepted < set(keys)
