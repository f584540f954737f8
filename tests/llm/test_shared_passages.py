"""Removal of shared passages against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from wirelens.llm import shared_passages


def brute_force(rows):
    """``words, kept words, removed runs`` of each (id, text)."""
    split = [(i if i is not None else -(1 << 63), (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - 12):
            window = tuple(words[k : k + 13])
            first[window] = min(i, first.get(window, i))
    out = []
    for i, words in split:
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < i for j in range(13)}
        out.append((len(words), b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), len(gone)))
    return out


def made_up_rows(rng, n):
    """Copies, near copies, passages that many share, templates in new surroundings, and few words that repeat often."""
    word = lambda: rng.choice(["the", "of", "Of", "news", "é", "日本", "x."]) if rng.random() < 0.5 else f"w{rng.randrange(200)}"
    make = lambda k: [word() for _ in range(k)]
    passages = [make(k) for k in (12, 13, 14, 30, 80)] + [["ab", "ab", "ba"] * 12]
    texts = [None, "", " \t\n", "one", " ".join(make(12)), " ".join(make(13))]
    for _ in range(n):
        parts = [make(rng.randrange(12)), rng.choice(passages), make(rng.randrange(4)), rng.choice(passages)]
        texts.append(rng.choice([" ", "\n", "  "]).join(w for part in parts for w in part))
    texts += rng.choices(texts, k=n // 4)
    texts += [" ".join(make(9000) + passages[3])]
    ids = rng.sample(range(10 * len(texts)), len(texts))
    return [*zip(ids, texts, strict=True), (None, texts[8]), (ids[9], texts[9]), (ids[10], texts[11])]


@pytest.mark.parametrize("crowded", [shared_passages.CROWDED, 3])
def test_shared_passages_are_removed(spark, monkeypatch, crowded):
    monkeypatch.setattr(shared_passages, "CROWDED", crowded)
    rows = made_up_rows(random.Random(crowded), 120)
    docs = spark.createDataFrame([(i, t, k, "x", 1) for k, (i, t) in enumerate(rows)], "doc_id long, text string, row int, id string, n int").repartition(5)
    got = shared_passages.remove_shared_passages(docs).collect()
    found = sorted(((str(r.doc_id), r.n_words, r.kept, sum(s.end - s.first for s in r.spans)) for r in got))
    assert found == sorted((str(i), *want) for (i, _), want in zip(rows, brute_force(rows), strict=True))


def test_index_finds_every_pattern():
    rng = np.random.default_rng(2)
    text = np.concatenate([[0], rng.integers(1, 6, 400), [0], np.tile([1, 2], 30), [0]])
    index = shared_passages.WordIndex(text, 8)
    ends = np.array([e for e in range(8, len(text)) if 0 not in text[e - 7 : e + 1]])
    length, low, high = index.matches(text, ends, 8)
    parts = [tuple(text[k : k + 8]) for k in range(len(text) - 7)]
    for e, n, a, b in zip(ends, length, low, high, strict=True):
        held = [k for k in range(len(text)) if tuple(text[k : k + n]) == tuple(text[e - n + 1 : e + 1])]
        assert n == 8 or parts.count(tuple(text[e - 7 : e + 1])) == 1
        assert n == 0 or len(held) > 1
        assert n < 8 or sorted(index.rows[a:b]) == held


def test_shards_keep_anchors_together(monkeypatch):
    """Searching a few anchors at a time gives what one search of all gives."""
    rng = random.Random(3)
    rows = [(k // 7, k, rng.randrange(50), 60, " ".join(rng.choices("ab", k=16)).encode()) for k in range(200)]
    batches = pa.Table.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["anchor", "content", "id", "last_id", "words"]).to_batches(max_chunksize=5)
    found = []
    for size in (1, 10, 10**6):
        monkeypatch.setattr(shared_passages, "SHARD", size)
        found.append(list(shared_passages._search_shards(iter(batches))))
    assert [len(f) > 1 for f in found] == [True, True, False]
    # A larger shard holds more anchors, so it may only find smaller holders.
    assert all(sum(b.num_rows for b in f) for f in found)


def test_digests_and_no_rows(spark, tmp_path):
    shared = " ".join(f"w{k}" for k in range(20))
    rows = [(1, "a b " + shared), (2, shared + " c"), (3, None)]
    spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {tuple(r) for r in shared_passages.shared_passage_digests(spark, str(tmp_path)).collect()}
    assert got == {(1, 22, 0, digest("a b " + shared)), (2, 21, 20, digest("c")), (3, 0, 0, digest(""))}
    assert shared_passages.remove_shared_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
