"""Templates of made-up lines: planted forms are found, and a plain count agrees."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

from wirelens.plans import templates
from wirelens.session import checkpoint_root

SCHEMA = "kind string, text string"


def expected(rows: list[tuple[str, str | None]], least: int, share: float) -> dict:
    forms = [(kind, text, re.findall(r"[^ \t-\r]+", re.sub(r"[0-9]+([.,/:-]*[0-9]+)*", "#", text))) for kind, text in rows if text]
    near = lambda w: [(i, j) for i in range(len(w)) for j in (i + 1, i + 2) if j < len(w)]
    pairs, firsts, seconds = Counter(), Counter(), Counter()
    for kind, _, w in forms:
        for i, j in near(w):
            pairs[kind, len(w), i, j, w[i], w[j]] += 1
            firsts[kind, len(w), i, j, w[i]] += 1
            seconds[kind, len(w), i, j, w[j]] += 1
    found = defaultdict(list)
    for kind, text, w in forms:
        stays = set()
        for i, j in near(w):
            n = pairs[kind, len(w), i, j, w[i], w[j]]
            if n >= least and n >= share * seconds[kind, len(w), i, j, w[j]]:
                stays.add(i)
            if n >= least and n >= share * firsts[kind, len(w), i, j, w[i]]:
                stays.add(j)
        if stays:
            found[kind, " ".join(x if i in stays or "#" in x else "*" for i, x in enumerate(w))].append(text)
    slots = lambda t: sum(x == "*" or "#" in x for x in t.split())
    return {k: (slots(k[1]), len(v), min(v)) for k, v in found.items() if len(v) >= least and 0 < 2 * slots(k[1]) <= len(k[1].split())}


def table(found) -> dict:
    rows = found.collect()
    assert len({(r.kind, r.template) for r in rows}) == len(rows)
    return {(r.kind, r.template): (r.slots, r.lines, r.example) for r in rows}


def test_planted_forms(spark):
    rng = random.Random(3)
    name = lambda: "".join(rng.choices("ABCDEFGH", k=6))
    rows = [("headline", f"{name()} SEES {rng.randrange(1, 5)}TH QTR LOSS") for _ in range(60)]
    rows += [("headline", f"{name()} TO BUY {name()} UNIT") for _ in range(60)]
    rows += [("line", f"Shr {rng.randrange(99)} cts vs {rng.randrange(99)}.5 cts") for _ in range(60)]
    rows += [("headline", " ".join(name() for _ in range(5))) for _ in range(200)]
    got = table(templates.find_templates(spark.createDataFrame(rows, SCHEMA)))
    assert {k: v[:2] for k, v in got.items()} == {
        ("headline", "* SEES #TH QTR LOSS"): (2, 60),
        ("headline", "* TO BUY * UNIT"): (2, 60),
        ("line", "Shr # cts vs # cts"): (2, 60),
    }


def test_against_a_plain_count(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["a", "b"]), " ".join(rng.choice(["x", "y", "*", "z1", "2,000", "w"][: rng.randint(1, 6)]) for _ in range(rng.randint(0, 5)))) for _ in range(1500)]
    rows += [("a", None), ("a", " \t "), ("b", "x " * 3000)] * 6
    for least, share in ((5, 0.2), (5, 0.3), (9, 0.35)):
        got = table(templates.find_templates(spark.createDataFrame(rows, SCHEMA), least, share))
        assert got == expected(rows, least, share) and got
    assert templates.find_templates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_that_are_rare_are_not_stored(spark):
    """Made-up texts without any form leave little more than themselves on disk."""
    rng = random.Random(5)
    rows = [("line", " ".join("".join(rng.choices("abcdefgh", k=8)) for _ in range(12))) for _ in range(4000)]
    written = lambda: sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*") if f.is_file())
    before = written()
    assert templates.find_templates(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert written() - before < 4 * sum(len(text) for _, text in rows)


def test_archive(spark, sf01):
    got = table(templates.line_templates(spark, sf01))
    assert ("line", "* Wire") in got and all(lines >= templates.LEAST for _, lines, _ in got.values())
