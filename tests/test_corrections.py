"""Edits between versions: they rebuild the newer text, and no smaller list exists."""

from __future__ import annotations

import random
import re

from wirelens.plans import corrections, store


def pieces(text: str) -> list[str]:
    return re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+$", text)


def fewest(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last if x == y else 1 + min(row[j], row[j - 1])
    return row[-1]


def check(old: str, new: str, removed: int, added: int, edits: list) -> None:
    built, at = [], 0
    for position, out, put in edits:
        assert position >= at and (out or put) and old[position : position + len(out)] == out
        built += [old[at:position], put]
        at = position + len(out)
    assert "".join(built) + old[at:] == new
    assert removed == sum(len(pieces(out)) for _, out, _ in edits) and added == sum(len(pieces(put)) for *_, put in edits)
    assert removed + added == fewest(pieces(old), pieces(new))


def test_random_texts():
    rng = random.Random(8)
    some = lambda: "".join(rng.choice(["a", "b", "é😀", "c"]) + rng.choice([" ", " ", "\n ", " ", ""]) for _ in range(rng.randint(0, 14)))
    for _ in range(3000):
        old, new = some(), some()
        check(old, new, *corrections.text_edits(old, new))
    assert corrections.text_edits("", "") == (0, 0, [])
    assert corrections.text_edits("x y ", "x y") == (1, 0, [(3, " ", "")])


def test_long_texts():
    rng = random.Random(9)
    words = [f"w{rng.randrange(300)}" for _ in range(60_000)]
    moved = words[500:] + words[:500]
    removed, added, edits = corrections.text_edits(" ".join(words), " ".join(moved))
    assert removed == added <= 501 and edits


def test_stored_versions(spark, sf01):
    versions = {(r.source_file, r.news_no, r.version): r for r in store.article_store_history(spark, sf01).collect()}
    want = set()
    for (source, no, version), row in versions.items():
        if version > 1:
            before = versions[source, no, version - 1]
            want |= {(source, no, version, f) for f in ("title", "body") if (row[f] or "") != (before[f] or "")}
    got = corrections.article_text_changes(spark, sf01).collect()
    assert {tuple(r[:4]) for r in got} == want and len(got) == len(want) > 0
    for r in got:
        old, new = (versions[r.source_file, r.news_no, v][r.field] or "" for v in (r.version - 1, r.version))
        check(old, new, r.pieces_removed, r.pieces_added, r.edits)


def test_missing_texts(spark):
    rows = [("f", 1, 1, None, "old text"), ("f", 1, 2, "", "new text"), ("f", 1, 3, "t", None), ("f", 2, 1, "alone", "x")]
    versions = spark.createDataFrame(rows, "source_file string, news_no int, version int, title string, body string")
    got = {(r.version, r.field): [tuple(e) for e in r.edits] for r in corrections.version_changes(versions).collect()}
    assert got == {(2, "body"): [(0, "old", "new")], (3, "title"): [(0, "", "t")], (3, "body"): [(0, "new text", "")]}
    assert corrections.version_changes(versions.limit(0)).count() == 0
