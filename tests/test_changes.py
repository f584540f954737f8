"""Word bursts and volume breaks against searches of every sequence, and spellings against all pairs."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import pytest

from tests.compare import assert_same, duck_rows
from wirelens.plans import changes, companies

DAY = dt.date(2025, 3, 1)


def archive_of(spark, folder, stories):
    """Write a made-up archive of (day, topic, body) stories, and its stop words."""
    lines = [(f"f{k % 3}", k, f"<STORY><DATE> {1 + day}-MAR-2025 10:00:00.00</DATE><TOPICS><D>{topic}</D></TOPICS><TITLE>t</TITLE><BODY>{body}</BODY></STORY>") for k, (day, topic, body) in enumerate(stories)]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(str(folder / "wire_lines.parquet"))
    spark.createDataFrame([("the",)], "word string").write.parquet(str(folder / "stop_words.parquet"))
    return str(folder)


def test_word_bursts(spark, tmp_path):
    rng = random.Random(4)
    days = [0, 1, 2, 4, 5, 6, 8, 9, 10]
    stories = []
    for day in days:
        for _ in range(rng.randint(8, 14)):
            words = [w for w, often in (("quake", day in (4, 5)), ("flood", day in (1, 2, 8, 9)), ("vote", day == 6), ("rain", True)) if rng.random() < (0.7 if often else 0.05)]
            stories.append((day, "x", " ".join(["The", *words, f"w{rng.randrange(9)}"])))
    want = set()
    held = [sum(d == day for d, _, _ in stories) for day in days]
    for word in {w.lower() for _, _, body in stories for w in body.split()} - {"the"}:
        word = "".join(c for c in word if c.isalpha())
        holds = lambda body: word in {"".join(c for c in w.lower() if c.isalpha()) for w in body.split()}
        r = [sum(d == day and holds(body) for d, _, body in stories) for day in days]
        p = sum(r) / len(stories)
        if 2 * p >= 1:
            continue
        cost = lambda q, k: -r[k] * math.log(q) - (held[k] - r[k]) * math.log(1 - q)
        total = lambda s: sum(cost(2 * p if on else p, k) + (math.log(len(days)) if on and not (k and s[k - 1]) else 0) for k, on in enumerate(s))
        best = min(itertools.product([0, 1], repeat=len(days)), key=lambda s: (round(total(s), 9), sum(s)))
        for on, run in itertools.groupby(range(len(days)), key=lambda k: best[k]):
            run = list(run)
            if on:
                want.add((word, DAY + dt.timedelta(days[run[0]]), DAY + dt.timedelta(days[run[-1]]), sum(r[k] for k in run)))
    got = {tuple(row) for row in changes.word_bursts(spark, archive_of(spark, tmp_path, stories)).collect()}
    assert got == want and {"quake", "flood"} <= {w for w, *_ in got}


def test_topic_volume_breaks(spark, tmp_path):
    rng, length = random.Random(5), 10
    level = {"up": [2] * 5 + [12] * 5, "flat": [3] * 10, "gone": [9] * 3 + [0] * 7, "one": [0] * 9 + [1]}
    counts = {topic: [max(0, n + rng.randint(-1, 1)) if n > 1 else n for n in days] for topic, days in level.items()}
    stories = [(day, topic, "b") for topic, days in counts.items() for day, n in enumerate(days) for _ in range(n)]
    want = set()
    for topic, n in counts.items():
        cost = lambda a, b: -sum(n[a:b]) * math.log(sum(n[a:b]) / (b - a)) if sum(n[a:b]) else 0
        options = []
        for size in range(length):
            for cuts in itertools.combinations(range(1, length), size):
                edges = [0, *cuts, length]
                options.append((round(sum(map(cost, edges, edges[1:])) + size * math.log(length), 6), size, edges))
        edges = min(options)[2]
        want |= {(topic, DAY + dt.timedelta(a), DAY + dt.timedelta(b - 1), sum(n[a:b]), sum(n[a:b]) / (b - a)) for a, b in zip(edges, edges[1:], strict=False)}
    got = {tuple(row) for row in changes.topic_volume_breaks(spark, archive_of(spark, tmp_path, stories)).collect()}
    assert got == want and len(got) > len(counts)


@pytest.mark.parametrize("letters", ["ab", "abcdefgh"])
def test_close_spellings(spark, letters):
    rng = random.Random(6)
    names = {"".join(rng.choices(letters, k=rng.randint(1, 13))) for _ in range(150)}
    names |= {name[:k] + rng.choice(letters) + name[k + rng.randint(0, 1) :] for name in list(names) for k in [rng.randrange(len(name))]}

    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    want = {(*sorted((a, b), key=lambda w: (len(w), w)), edits(a, b)) for a, b in itertools.combinations(sorted(names), 2) if 4 * edits(a, b) <= min(len(a), len(b))}
    got = [tuple(r) for r in companies.close_spellings(spark.createDataFrame([(n,) for n in names], "spelling string")).collect()]
    assert set(got) == want and len(got) == len(want)


def test_company_name_variants(spark, sf01, duck):
    assert_same(companies.company_name_variants(spark, sf01), duck_rows(duck, companies.COMPANY_NAME_VARIANTS_SQL))
