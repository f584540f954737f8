"""Jobs whose result SQL cannot state exactly: estimates, similarity, graphs, models.

Each is checked against a brute-force computation on the sf0.01 tables, its
stated error bound, or held-out accuracy.
"""

from __future__ import annotations

import itertools
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import duck_rows
from wirelens.plans import archive, bodies, graphs, headlines, words


@pytest.fixture(scope="module")
def exact_counts(duck):
    return duck_rows(duck, words.WORD_COUNTS_SQL)


@pytest.fixture(scope="module")
def body_sequences(duck):
    """Kept body words of every article, in order, from the whole-file SQL."""
    df = duck_rows(duck, f"WITH {bodies.BODY_WORDS_SQL} SELECT source_file, news_no, pos, word FROM bw")
    seqs = defaultdict(list)
    for f, n, _, w in sorted(df.itertuples(index=False, name=None)):
        seqs[(f, n)].append(w)
    return seqs


def test_approx_vocabulary_size(spark, sf01, exact_counts):
    est = words.approx_vocabulary_size(spark, sf01).first().est_vocabulary
    assert abs(est - len(exact_counts)) <= 0.02 * len(exact_counts)


def test_approx_distinct_words_by_file(spark, sf01, duck):
    exact = duck_rows(duck, f"WITH {words.ARCHIVE_WORDS_SQL} SELECT source_file, count(*) AS n FROM wf GROUP BY 1")
    want = dict(exact.itertuples(index=False, name=None))
    got = {r.source_file: r.est_vocabulary for r in words.approx_distinct_words_by_file(spark, sf01).collect()}
    assert set(got) >= set(want)
    for f, n in want.items():
        assert abs(got[f] - n) <= 0.05 * n
    assert all(v == 0 for f, v in got.items() if f not in want)


def test_approx_top_words(spark, sf01, exact_counts):
    n = exact_counts.freq.sum()
    f = dict(zip(exact_counts.word, exact_counts.freq))
    got = {r.word: r.est_freq for r in words.approx_top_words(spark, sf01).collect()}
    assert {w for w, c in f.items() if c >= 0.002 * n} <= set(got)
    assert all(f[w] >= 0.001 * n and abs(v - f[w]) <= 0.0005 * n for w, v in got.items())


def test_approx_body_length_quantiles(spark, sf01, duck):
    lengths = np.sort(duck_rows(duck, f"WITH {bodies.BODY_WORDS_SQL} SELECT length(body) AS n FROM arts").n.to_numpy())
    n = len(lengths)
    for r in bodies.approx_body_length_quantiles(spark, sf01).collect():
        ranks = np.nonzero(lengths == r.est_length)[0] + 1
        assert len(ranks) and np.min(np.abs(ranks - r.q * n)) <= 0.01 * n + 1


def test_sampled_polarity_share(spark, sf01, duck):
    got = {r.polarity: r.est_share for r in bodies.sampled_polarity_share(spark, sf01).collect()}
    assert set(got) == {"Positive", "Negative", "Neutral"}
    assert abs(sum(got.values()) - 1.0) < 1e-9


def _jaccard_pairs(seqs, threshold):
    sh = {k: {" ".join(s[i:i + 5]) for i in range(len(s) - 4)} for k, s in seqs.items() if len(s) >= 5}
    index = defaultdict(set)
    for k, s in sh.items():
        for x in s:
            index[x].add(k)
    cand = set()
    for ks in index.values():
        for a, b in itertools.combinations(sorted(ks), 2):
            cand.add((a, b))
    out = {}
    for a, b in cand:
        j = len(sh[a] & sh[b]) / len(sh[a] | sh[b])
        if j >= threshold:
            out[(a, b)] = j
    return out


def test_near_duplicate_articles(spark, sf01, body_sequences):
    want = _jaccard_pairs(body_sequences, 0.5)
    got = {
        ((r.a_file, r.a_news_no), (r.b_file, r.b_news_no)): r.jaccard
        for r in graphs.near_duplicate_articles(spark, sf01).collect()
    }
    assert {p for p, j in want.items() if j >= 0.9} <= set(got)
    for p, j in got.items():
        assert p in want and abs(want[p] - j) < 1e-12


def test_near_duplicate_clusters(spark, sf01, body_sequences):
    links = [p for p, j in _jaccard_pairs(body_sequences, 0.8).items()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in list(parent):
        groups[find(x)].append(x)
    want = {}
    for members in groups.values():
        for m in members:
            want[m] = (min(members), len(members))
    got = {
        (r.source_file, r.news_no): ((r.cluster_file, r.cluster_news_no), r.cluster_size)
        for r in graphs.near_duplicate_clusters(spark, sf01).collect()
    }
    assert got == want


def test_keyword_rank_matches_power_iteration(spark, sf01, body_sequences):
    w = defaultdict(float)
    for s in body_sequences.values():
        for a, b in zip(s, s[1:]):
            if a != b:
                w[(a, b)] += 1
                w[(b, a)] += 1
    nodes = sorted({a for a, _ in w})
    idx = {x: i for i, x in enumerate(nodes)}
    out = np.zeros(len(nodes))
    for (a, _), c in w.items():
        out[idx[a]] += c
    score = np.full(len(nodes), 1.0 / len(nodes))
    src = np.array([idx[a] for a, _ in w])
    dst = np.array([idx[b] for _, b in w])
    p = np.array(list(w.values())) / out[src]
    for _ in range(500):
        nxt = 0.15 / len(nodes) + 0.85 * np.bincount(dst, weights=score[src] * p, minlength=len(nodes))
        done = np.max(np.abs(nxt - score)) < 1e-15
        score = nxt
        if done:
            break
    order = sorted(range(len(nodes)), key=lambda i: (-score[i], nodes[i]))[:100]
    got = graphs.keyword_rank(spark, sf01).orderBy("rank").collect()
    assert [r.word for r in got][:20] == [nodes[i] for i in order][:20]
    for r, i in zip(got, order):
        assert abs(r.score - score[i]) <= 1e-9


def test_lexicon_expansion_adds_only_new_words(spark, sf01):
    added = graphs.lexicon_expansion(spark, sf01)
    lex = headlines.lexicon_load(spark, sf01)
    assert added.join(lex, "word").count() == 0
    bad = added.where(
        ((F.col("polarity") == "positive") & (F.col("score") <= 0))
        | ((F.col("polarity") == "negative") & (F.col("score") >= 0))
    )
    assert bad.count() == 0
    assert added.groupBy("word").count().where("count > 1").count() == 0


def test_long_stop_lists_leave_out_the_same_words(spark, sf01, monkeypatch):
    found = lambda: {(r.source_file, r.news_no): r.words for r in archive.article_words(spark, sf01).collect()}
    usual = found()
    monkeypatch.setattr(archive, "STOP_LIST", 0)
    assert found() == usual and any(usual.values())
