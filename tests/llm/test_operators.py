"""Corpus operators against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import itertools
import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from wirelens.llm import decontamination, near_duplicates, packing, quality_classifier, quality_rules, repeated_spans, segments, tables, token_counts, token_store, url_rules, warc

SCHEMA = "doc_id bigint, text string, lang string, source string, id bigint, n int"


@pytest.fixture(scope="module")
def rows():
    """Null, empty, short, repeated and long texts, near copies, and columns named like internal ones."""
    rng = random.Random(5)
    words = ["news", "wire", "the", "of", "Ünï", "日本", "a", "market", "rose", "fell", "don't", "x,", "*"] + [f"w{i}" for i in range(300)]
    make = lambda n: " ".join(rng.choices(words, k=n))
    base = make(120)
    near = base.split(" ")
    near[5] = "changed"
    texts = [None, "", " ", "one", "a  b\n\n c ", base, base, " ".join(near), base.upper(), make(40) + "\n" + base[100:420], "ab " * 400, make(3000)]
    texts += [make(rng.randint(1, 90)) for _ in range(20)] + ["<|endoftext|> </s> ▁ x", "\n".join(["same line here"] * 12)]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, None, "s", 7, None) for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def ids(rows, tokenizers):
    tokenizer = Tokenizer.from_file(tokenizers[0])
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_token_counts(docs, rows, tokenizers):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizers[1])
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, tokenizers[1]).collect()}
    assert got == {i: (len((t or "").encode()), len(model.encode(t or ""))) for i, t in rows}


def test_segments_of_long_texts(ids, rows, tokenizers, monkeypatch):
    monkeypatch.setattr(segments, "CHUNK_CHARS", 50)
    values = segments.id_coder(tokenizers[0]).values([t or "" for _, t in rows])
    assert [np.frombuffer(b"".join(v), "<u4").tolist() for v in values] == [ids[i] for i, _ in rows]


@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_ids_put_together_from_known_words(ids, rows, tokenizers, monkeypatch, limit):
    """Words are learnt in one batch and met again in the next, or forgotten in between."""
    monkeypatch.setattr(segments, "MAX_WORD_BYTES", limit)
    monkeypatch.setattr(segments, "_CODERS", {})
    coder = segments.id_coder(tokenizers[0])
    for size in (len(rows), 1, 7):
        for at in range(0, len(rows), size):
            part = rows[at : at + size]
            got = coder.joined(pa.array([t or "" for _, t in part]))
            assert [np.frombuffer(v, "<u4").tolist() for v in got] == [ids[i] for i, _ in part]
    closed = ["rose, fell. rose,. (x), x)! ,. é, 5% don't. 日本! a,b, \n,", "a rose! rose, fell fell."]
    want = [e.ids for e in Tokenizer.from_file(tokenizers[0]).encode_batch(closed, add_special_tokens=False)]
    assert [np.frombuffer(v, "<u4").tolist() for v in coder.joined(pa.array(closed))] == want


def test_token_store_round_trip(spark, docs, ids, tokenizers, tmp_path):
    path = str(tmp_path / "blocks")
    token_store.write_token_blocks(docs, path, tokenizers[0], end_id=2, block_ids=500)
    got = {r.doc_id: (r.start, crc(np.frombuffer(r.ids, "<u4"))) for r in token_store.read_token_blocks(spark, path).collect()}
    at, want = 0, {}
    for i in sorted(ids):
        want[i] = (at, crc([*ids[i], 2]))
        at += len(ids[i]) + 1
    assert got == want


@pytest.mark.parametrize("values", [[1], [0, 0, 5], sorted(random.Random(3).choices(range(10**6), k=2000)), list(range(0, 90000, 3))])
def test_elias_fano_select(values):
    code = token_store.EliasFano.encode(np.array(values))
    assert code.values(len(values)).tolist() == values
    assert [code.select(i) for i in range(len(values))] == values


def test_stored_documents_are_found_by_id(spark, docs, tokenizers, tmp_path):
    token_store.write_token_blocks(docs.unionByName(docs.where("doc_id = 5")), str(tmp_path / "blocks"), tokenizers[0], end_id=2, block_ids=700)
    every = sorted(token_store.read_token_blocks(spark, str(tmp_path / "blocks")).collect())
    for wanted in ([0, 5, 11, 12, 30, 999], []):
        found = token_store.read_documents(spark, str(tmp_path / "blocks"), wanted).collect()
        assert sorted(found) == [r for r in every if r.doc_id in wanted]


def test_packing(docs, ids, tokenizers):
    pieces = packing.pack_documents(docs, tokenizers[0], capacity=256).toPandas().sort_values(["doc_id", "piece"])
    for i, mine in pieces.groupby("doc_id"):
        whole = [*ids[i], 0]
        assert mine.start.tolist() == [0, *mine.length.cumsum()[:-1]] and mine.length.sum() == len(whole)
        assert all(n == 256 for n in mine.length[1:])
        assert [crc(whole[a : a + n]) for a, n in zip(mine.start, mine.length, strict=True)] == mine.ids_crc32.tolist()
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 256
    assert placed.sequence_id.nunique() <= 1 + 1.25 * placed.length.sum() / 256


def test_quality_statistics_and_cascade(docs, rows):
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for i, text in rows:
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 1500 else None
        assert got[i].n_words == len(words) and got[i].word_chars == sum(len(w.decode()) for w in words)
        assert covered is None or got[i].n_repeat_words == len(covered)
        assert not got[i].kept or not got[i].base_failed
    assert got[len(rows) - 1].n_dup_lines == 11
    kept = {r.doc_id for r in quality_rules.drop_rejected(docs).collect()}
    assert kept == {i for i, r in got.items() if r.kept}


def test_cheap_selective_rules_come_first():
    rules = {"never": lambda d: False, "always": lambda d: True}
    assert quality_rules.cascade_order([" ".join(f"w{i}" for i in range(20))] * 5, rules) == ["always", "never"]


def test_url_rules(spark):
    urls = ["http://a.Example.net/en/x?q", "https://example.net/de/", "http://net", "http://net/", "http://badexample.net.org/fr/", "x", None, "http://example.com/de/#a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, spark.sql(url_rules.CRAWL_RULES)).collect()}
    assert got == {
        0: ("a.example.net", "/en/x", "example.net/en/", "allow"), 1: ("example.net", "/de/", "net/", "block"), 2: ("net", "", None, "allow"),
        3: ("net", "/", "net/", "block"), 4: ("badexample.net.org", "/fr/", "org/fr/", "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("example.com", "/de/", "example.com/de/", "block"),
    }


def check_removed(got, rows):
    seen = set()
    for i, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(raw[k : k + 100])
        assert got[i].kept == np.frombuffer(raw, np.uint8)[~gone].tobytes()
        assert sum(s.end - s.first for s in got[i].spans) == gone.sum()


def test_repeated_strings_are_removed(docs, rows):
    check_removed({r.doc_id: r for r in repeated_spans.remove_repeats(docs).collect()}, rows)


def test_common_phrases_in_new_surroundings(spark, monkeypatch):
    """Made-up templates of several lengths, more often than a task may compare; some share a few bytes around them."""
    rng, limit = random.Random(3), 12
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    phrases = [letters(n) for n in (40, 70, 95, 99, 100, 160)] + ["ab" * 45]
    near = [letters(n) for n in (3, 8, 30, 60)]
    texts = ["".join(letters(rng.randint(0, 90)) + rng.choice(near) + p + rng.choice(near) for p in phrases) + letters(50) for _ in range(60)]
    rows = list(enumerate(texts))
    monkeypatch.setattr(repeated_spans, "STRETCHES", limit)
    compared, plain = [], repeated_spans.map_batches

    def watched(df, function, schema):
        if function is repeated_spans._compare_stretches:
            compared.append(df.groupBy("anchor").count().agg({"count": "max"}).first()[0])
        return plain(df, function, schema)

    monkeypatch.setattr(repeated_spans, "map_batches", watched)
    got = {r.doc_id: r for r in repeated_spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    check_removed(got, rows)
    assert len(compared) == 1 and compared[0] <= limit


def test_damaged_record_is_located(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a/{i}" if i else None, "x\r\n\r\nWARC/1.1" * i) for i in range(300)], "page_id int, url string, html string").coalesce(1)
    for name, changed in (("a", -1), ("b", 123)):
        warc.write_warc(pages.selectExpr("page_id", "url", f"if(page_id = {changed}, replace(html, 'x', 'y'), html) html"), str(tmp_path / name), "2025-03-01T00:00:00Z")
    one, two = (warc.read_warc(spark, str(tmp_path / name)) for name in "ab")
    assert one.count() == 300
    assert [(r.left_id, r.status) for r in warc.audit_replicas(one, two).collect()] == [("<urn:page:123>", "changed")]
    assert warc.audit_replicas(one, one).count() == 0


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """A written archive of made-up pages: its bytes, and its records as read."""
    path = tmp_path_factory.mktemp("warc") / "pages"
    pages = spark.range(40).selectExpr("id page_id", "concat('http://a/', id) url", "repeat(sha2(string(id), 256), 9) html").coalesce(1)
    warc.write_warc(pages, str(path), "2025-03-01T00:00:00Z")
    (file,) = path.glob("part-*")
    return file.read_bytes(), warc.read_warc(spark, str(path)).orderBy("offset").collect()


def replica(spark, folder, data: bytes):
    """Records of an archive that holds ``data``."""
    folder.mkdir()
    (folder / "part-00000-c000.txt").write_bytes(data)
    return warc.read_warc(spark, str(folder))


def test_damage_to_stored_bytes_is_located(spark, tmp_path, archive):
    """Bytes of the written file are flipped on purpose, in neighbours too, and its end is cut off."""
    data, records = archive
    assert len(gzip.decompress(data).split(b"WARC/1.1")) == 41 and len(records) == 40
    flipped = bytearray(data)
    for k, at in ((0, 0), (7, 200), (8, 150), (20, records[20].length - 6)):
        flipped[records[k].offset + at] ^= 4
    one, two = replica(spark, tmp_path / "a", data), replica(spark, tmp_path / "b", bytes(flipped[:-30]))
    found = {r.left_id: (r.status, r.right_id, r.right_sha256) for r in warc.audit_replicas(one, two).collect()}
    stored = lambda k: bytes(flipped[:-30])[records[k].offset : records[k].offset + records[k].length]
    assert found == {f"<urn:page:{k}>": ("changed", None, hashlib.sha256(stored(k)).hexdigest()) for k in (0, 7, 8, 20, 39)}


def test_records_that_moved_are_not_damage(spark, tmp_path, archive):
    """The made-up replica lacks one record, and has one more, one shorter and one twice."""
    data, records = archive
    members = [data[r.offset : r.offset + r.length] for r in records]
    extra, short = (warc._pack(f"WARC/1.1\r\nWARC-Record-ID: <urn:page:{k}>\r\nContent-Length: 1\r\n\r\nx\r\n\r\n".encode()) + b"\0" for k in (99, 25))
    other = [*members[:3], *members[4:15], extra, *members[15:25], short, *members[26:], members[30]]
    one, two = replica(spark, tmp_path / "a", data), replica(spark, tmp_path / "b", b"".join(other))
    page = "<urn:page:{}>".format
    found = [(r.left_id, r.right_id, r.status) for r in warc.audit_replicas(one, two).collect()]
    assert sorted(found, key=str) == sorted(
        [(page(3), None, "only_left"), (None, page(99), "only_right"), (page(25), page(25), "changed"), (None, page(30), "only_right")], key=str
    )


def test_archives_packed_in_other_ways(archive):
    """One stream for all records, members that cut records, and no packing give the same records."""
    data, records = archive
    plain = gzip.decompress(data)
    cut = b"".join(gzip.compress(plain[k : k + 1000]) for k in range(0, len(plain), 1000))
    for other in (plain, gzip.compress(plain), cut, data + bytes(9)):
        assert [r[2:] for r in warc.stored_records(other)] == [(r.record_id, r.sha256) for r in records]
    assert gzip.decompress(warc._pack(bytes(1 << 24)) + b"\0") == bytes(1 << 24)


def test_quality_classifier_on_held_out_documents(spark):
    rng = random.Random(2)
    good = lambda: " ".join(rng.choices(["clear", "report", "market", "rose", "today"], k=30))
    bad = lambda: " ".join(rng.choices(["BUY!!", "NOW***", "$$$", "CLICK!!"], k=30))
    data = [(i, good() if i % 3 else bad(), f"site{i % 4}", None) for i in range(300)] + [(300, None, None, None)]
    texts = spark.createDataFrame(data, "doc_id int, text string, site string, section string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(100)] + [(5000, None, 1)], "doc_id int, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in quality_classifier.classify(texts, labels).collect()}
    assert len(kept) == 301 and all(kept[i] == (i % 3 > 0) for i in range(100, 300))


def test_shares_leave_the_document_out(spark):
    """Posteriors of made-up sites and sections, some with a single document, against plain sums."""
    rng = random.Random(9)
    word = lambda good: rng.choice(["clear", "report", "rose"] if rng.random() < good else ["BUY!!", "NOW***"])
    data = [(i, " ".join(word(rng.choice([0.2, 0.8])) for _ in range(9)), f"s{i % 5}" if i else "alone", rng.choice("ab")) for i in range(120)]
    labels = spark.createDataFrame([(i, int(i % 2), 0) for i in range(60)], "doc_id int, quality int, toxic int")
    got = quality_classifier.classify(spark.createDataFrame(data, "doc_id int, text string, site string, section string"), labels).toPandas()
    got = got.merge(pd.DataFrame(data, columns=["doc_id", "text", "site", "section"]), on="doc_id")

    def weight(groups):
        sizes, sums, q = groups.size(), groups.sum(), got.text_quality
        within = max(1e-9, ((q**2).sum() - (sums**2 / sizes).sum()) / (len(q) - len(sizes)))
        spread = ((sums**2 / sizes).sum() - q.sum() ** 2 / len(q) - (len(sizes) - 1) * within) / (len(q) - (sizes**2).sum() / len(q))
        return min(1e6, max(1.0, within / max(1e-9, spread)))

    overall = got.text_quality.mean()
    of_site, of_section = weight(got.groupby("site").text_quality), weight(got.groupby(["site", "section"]).text_quality)
    for r in got.itertuples():
        site = got[(got.site == r.site) & (got.doc_id != r.doc_id)]
        share = (site.text_quality.sum() + of_site * overall) / (len(site) + of_site)
        section = site[site.section == r.section]
        below = (section.text_quality.sum() + of_section * share) / (len(section) + of_section)
        assert abs(r.site_share - share) < 1e-6 and abs(r.section_share - below) < 1e-6
        assert r.doc_id or abs(below - overall) < 1e-6  # nothing else is known of a document alone on its site


def test_near_duplicates(docs, rows):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    parent[a] = parent[b] = min(parent[a], parent[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.link_near_duplicates(docs).collect()}
    assert got == {i: (len(s), parent[i]) for i, s in sets.items()}


@pytest.mark.parametrize("hub_rounds", [1, 2])
def test_families_of_copies_of_copies(spark, monkeypatch, hub_rounds):
    """Chains of made-up texts that differ ever more, so that families touch at their edges only."""
    monkeypatch.setattr(near_duplicates, "HUB_ROUNDS", hub_rounds)
    rng, texts = random.Random(7), []
    passage = [f"p{i}" for i in range(60)]
    for family in range(6):
        words = [f"f{family}w{i}" for i in range(140)] + passage
        for _ in range(25):
            texts.append(" ".join(words))
            if rng.random() < 0.5:
                words = list(words)
            for at in rng.sample(range(200), rng.choice([1, 2, 4, 6])):
                words[at] = f"c{rng.randrange(10**6)}"
    rng.shuffle(texts)
    sets = [set(near_duplicates.shingles(t)) for t in texts]
    parent = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and parent[a] != parent[b]:
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.link_near_duplicates(docs).collect()}
    assert len(set(parent)) > 6 and got == dict(enumerate(parent))


def test_benchmark_passages(spark, docs, rows):
    words = {i: decontamination.words(t or "") for i, t in rows}
    passage = b" ".join(words[5][20:50]).decode()
    items = spark.createDataFrame([("a", passage), ("b", "one"), ("c", None), (None, passage), ("d", "")], "item_id string, text string")
    got = {r.doc_id: r for r in decontamination.find_contamination(docs, items).collect()}
    phrases = {tuple(words[5][20 + k : 30 + k]) for k in range(21)}
    for i, text in words.items():
        hit = {k + j for k in range(len(text)) if tuple(text[k : k + 10]) in phrases for j in range(10)} | {k for k, w in enumerate(text) if w == b"one"}
        assert (got[i].n_words, got[i].n_hit) == (len(text), len(hit))
    assert got[3]["items"] == ["b"] and got[6]["items"] == ["a"]
    unnamed = spark.createDataFrame([(None, passage)], "item_id string, text string")
    hits = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.find_contamination(docs, unnamed).collect()}
    assert hits[5] == (30, []) and hits[3] == (0, [])
    moved = " ".join([*passage.split()[:15], "inserted", *passage.split()[15:]])
    near = decontamination.search_index(decontamination.build_index(docs.where("doc_id = 5")), spark.createDataFrame([("m", moved)], "item_id string, text string"), 20, slack=1)
    assert near.count() == 0  # the inserted word itself is unknown


def test_wide_rows_share_small_row_groups(spark):
    """Readers decode whole row groups, so a few large rows must not wait for a hundredth."""
    stored = tables.staged(spark.range(30).coalesce(1), "wide_rows", wide=True)
    (file,) = stored.inputFiles()
    found = pq.ParquetFile(file.removeprefix("file://")).metadata
    assert stored.count() == 30 and max(found.row_group(i).num_rows for i in range(found.num_row_groups)) <= tables.WIDE_ROWS


def test_passages_with_a_word_put_in(spark):
    """Made-up documents: a passage as it is, with one word put in, with two, and with one left out."""
    passage, other = [f"p{i}" for i in range(30)], [f"o{i}" for i in range(12)]
    texts = [
        other + passage + other, other + passage[:15] + ["in"] + passage[15:] + other, other + passage[:15] + ["in", "in"] + passage[15:],
        passage[:12] + passage[13:], passage[:9] + other, other,
    ]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(passage))], "item_id string, text string")
    got = {r.doc_id: (r.n_hit, r.n_near) for r in decontamination.find_contamination(docs, items, slack=1).collect()}

    def covered(text, slack):
        fits = lambda s, k: all(passage[k + i] in text[max(0, s + i - slack) : s + i + slack + 1] for i in range(10))
        return len({s + i for k in range(21) for s in range(len(text)) if text[s] == passage[k] and fits(s, k) for i in range(10) if s + i < len(text)})

    assert got == {i: (covered(t, 0), covered(t, 1)) for i, t in enumerate(texts)}
    assert got[1][1] > got[1][0] > 0



def test_pipeline_tells_rows_with_one_id_apart(spark, tmp_path):
    """Made-up rows: a document loaded twice, copies without id, and ids that stand for two texts."""
    rng = random.Random(11)
    a, b, c, d, e, leak = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(6))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, a), (None, d), (None, d), (4, leak), (4, e), (None, leak + " more")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    spark.createDataFrame([("q", leak)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = lambda df: sorted(((r.doc_id, r.text) for r in df.collect()), key=str)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert texts(kept) == sorted([(1, a), (2, b), (3, c), (None, d), (4, leak), (4, e)], key=str)
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, str(tmp_path))
    assert cut.columns == docs.columns
    assert [t for t in texts(cut) if len(t[1]) > 5] == sorted([(1, a), (2, b), (3, c), (None, d), (4, leak), (4, e)], key=str)
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, str(tmp_path))
    assert texts(clean) == sorted([row for row in rows if leak not in row[1]], key=str)


def test_empty_tables(spark, docs, tokenizers):
    none = docs.where("false")
    assert packing.pack_documents(none, tokenizers[0]).count() == 0
    assert repeated_spans.remove_repeats(none).count() == 0
    assert near_duplicates.link_near_duplicates(none).count() == 0
    assert quality_rules.judge_quality(none).count() == 0
    assert decontamination.find_contamination(none, spark.createDataFrame([], "item_id int, text string")).count() == 0
    assert quality_classifier.classify(none.selectExpr("*", "source site", "lang section"), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0


def test_near_duplicates_from_one_template(spark):
    """Made-up texts that share a template, some too far apart to link, against all pairs."""
    rng = random.Random(12)
    texts = []
    for k in range(160):
        words = [f"t{i}" for i in range(rng.choice([12, 16, 16, 24]))]
        texts.append(" ".join(words + [f"x{k % 40}y{i}" for i in range(rng.randint(0, 5))]))
    sets = [set(near_duplicates.shingles(t)) for t in texts]
    family = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and family[a] != family[b]:
            low, high = sorted((family[a], family[b]))
            family = [low if f == high else f for f in family]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.link_near_duplicates(docs).collect()}
    assert got == dict(enumerate(family)) and len(set(family)) > 1


def test_tasks_give_back_the_memory_they_freed(spark):
    def resident(pid: int) -> float:
        with open(f"/proc/{pid}/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    def use(batches):
        held = [pa.array(np.arange(20_000)).cast(pa.int32()) for _ in range(4000)]
        used = pa.total_allocated_bytes()
        del held
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([os.getpid()] * len(batch)), pa.array([used] * len(batch))], ["pid", "used"])

    (row,) = tables.map_batches(spark.range(1, numPartitions=1), use, "pid bigint, used bigint").collect()
    assert row.used > 300e6 and resident(row.pid) < 250
