"""Article summaries against exact fractions over the same articles."""

from __future__ import annotations

import os
import re
from fractions import Fraction

from wirelens.plans import archive, summaries


def expected(body: str, stop: set[str]) -> str:
    ends = re.sub(r"(\S*[.?!])(?=\s|$)", lambda m: m[0] if re.fullmatch(r"([A-Za-z]\.)+", m[0]) else m[0] + "\0", body, flags=re.ASCII)
    found = []
    for text in ends.split("\0"):
        pieces = re.findall(r"\S+", text, flags=re.ASCII)
        words = [w for w in (re.sub("[^a-z]", "", p.lower()) for p in pieces) if w and w not in stop]
        if words:
            found.append((" ".join(pieces), words))
    every = [w for _, words in found for w in words]
    share = {w: Fraction(every.count(w), len(every)) for w in set(every)}
    picked = set()
    for _ in range(min(3, len(found))):
        best = max((i for i in range(len(found)) if i not in picked), key=lambda i: (sum(share[w] for w in found[i][1]) / len(found[i][1]), -i))
        picked.add(best)
        share |= {w: share[w] ** 2 for w in set(found[best][1])}
    return " ".join(found[i][0] for i in sorted(picked))


def test_small_texts():
    cut = lambda text: summaries.summary(text, frozenset({"the"}))
    assert cut("") == cut(" \n ") == cut("The the. 12!") == ""
    assert cut("Oil rose  in the\nU.S. today. Oil oil. 5 %. Oil fell. Gold") == "Oil oil. Oil fell. Gold"
    assert summaries.sentences("In the U.S. A. b? c") == [["In", "the", "U.S.", "A.", "b?"], ["c"]]


def test_all_articles(spark, sf01):
    stop = {r.word for r in spark.read.parquet(os.path.join(sf01, "stop_words.parquet")).collect()}
    want = {(a.source_file, a.news_no): (a.title, expected(a.body, stop)) for a in archive.article_ingest(spark, sf01).collect()}
    got = {(r.source_file, r.news_no): (r.title, r.summary) for r in summaries.article_summaries(spark, sf01).collect()}
    assert got == want and len(got) > 100
