"""The filter audit against every order of the filters, applied one after the other to made-up documents."""

from __future__ import annotations

import itertools
import random
import re

from wirelens.llm import filter_audit


def brute_force(docs, labels):
    failing = {}
    for i, text, _ in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        failing[i] = {name for name, bad in {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text or "")) > 5 * len(text or ""),
            "D": bool(re.search("[#$%&*|]", text or "")),
            "E": any(j < i and (other or "") == (text or "") for j, other, _ in docs),
        }.items() if bad}
    rows = {}
    for part in {p or "" for _, _, p in docs}:
        mine = [i for i, _, p in docs if (p or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = mine
            for step, name in enumerate(order, 1):
                lost = [i for i in left if name in failing[i]]
                left = [i for i in left if name not in failing[i]]
                fails = [i for i in mine if name in failing[i]]
                rows[part, order, step] = [
                    len(left), len(lost), len(fails) - len(lost), sum(failing[i] == {name} for i in fails),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in lost), sum(labels.get(i, (0, 0))[1] == 1 for i in lost),
                ]
    for (part, order, step), row in rows.items():
        row.append(sum(rows[part, o, o.index(order[step - 1]) + 1][1] for o in map("".join, itertools.permutations("ABCDE"))))
    return rows


def test_every_order_of_the_filters(spark, tmp_path):
    rng = random.Random(8)
    texts = [None, "", " \n", "É" * 30]
    for _ in range(60):
        words = [rng.choice(["Big", "news", "x#", "wire"]) if rng.random() < 0.1 else f"w{rng.randrange(rng.choice([20, 900]))}" for _ in range(rng.choice([5, 49, 50, 80, 400]))]
        texts.append(" ".join(words).upper() if rng.random() < 0.2 else " ".join(words))
    texts += rng.choices(texts, k=30)
    docs = [(i, t, rng.choice(["a", "a", "b", None, ""])) for i, t in enumerate(texts)] + [(900, texts[9], "only here"), (901, " ".join(f"w{k}" for k in range(60)), "clean")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 95, 2)} | {5000: (1, 1)}
    table = spark.createDataFrame([(i, t, "en", p, 0, "x") for i, t, p in docs], "doc_id long, text string, lang string, source string, n_chars long, part string")
    table.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = filter_audit.corpus_filter_audit(spark, str(tmp_path))
    assert {r[:3]: list(r[3:]) for r in got.collect()} == brute_force(docs, labels)
    assert got.columns[3:] == ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def test_repeated_ids_null_ids_and_no_rows(spark):
    """A made-up document loaded twice, and one without an id."""
    texts = spark.createDataFrame([(1, "a", "p"), (1, "a", "p"), (None, "b", "p"), (2, "a", "p")], "doc_id int, text string, part string")
    none = spark.createDataFrame([], "doc_id int, quality int, toxic int")
    found = filter_audit.audit_filters(texts, filter_audit.failing_documents(texts), none)
    assert {(r.kept, r.removed) for r in found.where("filter_order = 'EABCD' and step < 3").collect()} == {(3, 1), (0, 3)}
    assert filter_audit.audit_filters(texts.where("false"), filter_audit.failing_documents(texts.where("false")), none).count() == 0
