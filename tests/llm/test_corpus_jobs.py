"""The corpus jobs as they are run on a folder of tables, against plain Python over the same rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from wirelens.llm import decontamination, near_duplicates, packing, quality_rules, repeated_spans, token_counts, token_store

#: Columns that the corpus may bring along, named like those that the jobs add or use inside.
CLASHING = ["id", "n", "kept", "spans", "items", "start", "length", "group", "shingle", "n_bytes", "n_tokens", "n_words", "ids", "piece", "site", "given_id", "_row"]


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts with copies, near copies, shared and benchmark passages, and texts of no or one word."""
    rng = random.Random(21)
    make = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    passage, leak, base = make(60), make(14), make(150)
    near = base.split(" ")
    near[70] = "changed"
    texts = [None, "", "one", "Ünï #tag\n*\n*\n", base, base, " ".join(near), make(50) + "\n" + passage, passage + " " + make(90), make(30) + " " + leak.upper() + ". " + make(30), "go " * 300, make(5000)]
    items = [("b10", leak), ("b2", leak + " " + make(3)), ("b3", make(20)), ("b4", None), ("b1", "one")]
    return dict(enumerate(texts)), items


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    texts, items = corpus
    path = tmp_path_factory.mktemp("corpus")
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.select("*", *(F.lit("x").alias(c) for c in CLASHING)).repartition(3).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame(items, "item_id string, text string").write.parquet(str(path / "benchmark.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def ids(corpus):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in corpus[0].items()}


def found(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select("doc_id", *columns).collect()}


def test_token_counts_and_limit(spark, corpus, folder):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    sizes = {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in corpus[0].items()}
    got = found(token_counts.document_token_counts(spark, folder), "n_bytes", "n_tokens", "over_limit")
    assert got == {i: (size, n, n > 4096) for i, (size, n) in sizes.items()} and got[11][2]


def test_packed_pieces_hold_every_token(spark, folder, ids):
    held, places = {}, {}
    for r in packing.packed_documents(spark, folder).orderBy("doc_id", "piece").collect():
        own = [*ids[r.doc_id], 0]
        assert r.start == sum(held.get(r.doc_id, [])) and 0 < r.length <= 2048
        assert r.ids_crc32 == zlib.crc32(np.array(own[r.start : r.start + r.length], "<u4").tobytes())
        held.setdefault(r.doc_id, []).append(r.length)
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert {i: sum(n) for i, n in held.items()} == {i: len(x) + 1 for i, x in ids.items()}
    for pieces in places.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_stored_tokens(spark, folder, ids):
    want, start = {}, 0
    for i, own in sorted(ids.items()):
        own = [*own, 2]
        want[i] = (start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        start += len(own)
    assert found(token_store.stored_token_digests(spark, folder), "start", "n_tokens", "ids_crc32") == want


def test_quality_statistics(spark, corpus, folder):
    got = found(quality_rules.document_quality(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    for i, text in corpus[0].items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        places: dict[tuple, list[int]] = {}
        for k in range(len(words) - 4):
            places.setdefault(tuple(words[k : k + 5]), []).append(k)
        repeated = len({k + j for at in places.values() if len(at) > 1 for k in at for j in range(5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        assert got[i][:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated, failed)
        assert not (failed and got[i][6])


def test_repeated_text_digests(spark, corpus, folder):
    got = found(repeated_spans.repeated_text_digests(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    seen, want = set(), {}
    for i, text in corpus[0].items():
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(raw[k : k + 100])
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[i] = (len(raw), int(gone.sum()), runs, sha(np.frombuffer(raw, np.uint8)[~gone[:-1]].tobytes()))
    assert got == want and want[8][1] > 100


def test_families_of_near_duplicates(spark, folder):
    got = found(near_duplicates.near_duplicate_components(spark, folder), "component_id")
    assert got == {i: (4 if i in (5, 6) else i,) for i in got} and len(got) == 12


def test_benchmark_contamination(spark, corpus, folder):
    texts, items = corpus
    words = lambda t: re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {name: {tuple(w[k : k + 10]) for k in range(max(1, len(w) - 9))} for name, t in items if (w := words(t))}
    want = {}
    for i, text in texts.items():
        own, hit, names = words(text), set(), set()
        for name, phrases in windows.items():
            for k in range(len(own)):
                for size in {len(p) for p in phrases}:
                    if tuple(own[k : k + size]) in phrases:
                        hit.update(range(k, k + size))
                        names.add(name)
        want[i] = (len(own), len(hit), len(names), sha(",".join(sorted(names)).encode()), bool(hit))
    got = found(decontamination.benchmark_contamination(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == want and want[9][1:3] == (14, 2)


def test_whole_pipeline(spark, folder):
    """Clean documents come out whole, one of each family, without the leaked one."""
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed == {4, 7, 8, 11}
