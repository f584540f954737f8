"""Rule-based quality filter that runs its rules in the order that rejects most per second.

Every document gets base statistics. The further rules form a cascade: a
sample of documents tells how long each rule takes and how many documents it
rejects, the rules run in descending order of rejections per second, and a
document leaves the cascade at the first rule that rejects it. The order
changes the cost, never the verdict.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.tables import by_bytes, documents, map_batches

WINDOW = 5
SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
#: Documents on which cost and selectivity are measured.
SAMPLE_DOCUMENTS = 500


class Document(NamedTuple):
    """A text with the base statistics that rules may use."""

    text: str
    words: list[bytes]
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def repeated_words(words: list[bytes]) -> int:
    """Words covered by 5-word windows that occur at least twice, first occurrences included."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        windows = (windows ^ (windows >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    # Equal hashes only propose windows; the words decide.
    at = np.flatnonzero(np.isin(windows, twice))
    ids: dict[bytes, int] = {}
    same: dict[tuple[int, ...], int] = {}
    groups = np.fromiter(
        (same.setdefault(tuple(ids.setdefault(w, len(ids)) for w in words[i : i + WINDOW]), len(same)) for i in at.tolist()), np.int64, len(at)
    )
    at = at[np.bincount(groups)[groups] > 1]
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def describe(text: str) -> Document:
    """Base statistics of a text. Words are runs of anything but ASCII white space."""
    raw = text.encode()
    n_dup_lines = 0
    if "\n" in text:
        n_dup_lines = sum(n - 1 for line, n in Counter(raw.split(b"\n")).items() if n > 1 and line.strip(SPACE))
    words = raw.split()
    return Document(
        text, words, len(text) - len(raw) + len(raw.translate(None, SPACE)),
        len(raw) - len(raw.translate(None, SYMBOLS)), n_dup_lines, repeated_words(words),
    )


def base_failed(d: Document) -> bool:
    """Fewer than 10 words, or over a fifth of the words in repeated windows."""
    return len(d.words) < 10 or 100 * d.n_repeat_words > 20 * len(d.words)


_LETTERS = re.compile(r"[^\W\d_]")


def _shouted(d: Document) -> bool:
    upper = sum(map(str.isupper, d.text))
    return 2 * upper > sum(map(str.isalpha, d.text))


#: Rules by name; each tells whether it rejects a document. The limits are those
#: in common use for web text: symbols per word, repeated lines, mean word length,
#: words with a letter, and lines that are list items or cut short.
RULES: dict[str, Callable[[Document], bool]] = {
    "symbols": lambda d: d.n_symbols > 0.1 * len(d.words),
    "repeated_lines": lambda d: d.n_dup_lines > 0.3 * (d.text.count("\n") + 1),
    "word_length": lambda d: not 2 * len(d.words) <= d.word_chars <= 15 * len(d.words),
    "capitals": _shouted,
    "words_with_letters": lambda d: sum(1 for w in d.words if _LETTERS.search(w.decode())) < 0.7 * len(d.words),
    "list_items": lambda d: sum(line.lstrip().startswith(("-", "•", "*")) for line in d.text.split("\n")) > 0.9 * (d.text.count("\n") + 1),
    "cut_lines": lambda d: sum(line.rstrip().endswith(("...", "…")) for line in d.text.split("\n")) > 0.3 * (d.text.count("\n") + 1),
}


def cascade_order(sample: list[str], rules: dict[str, Callable[[Document], bool]] | None = None) -> list[str]:
    """Names of ``rules`` by rejections per second on ``sample``, highest first.

    Rules that reject nothing there come last, the cheapest of them first.
    """
    rules = RULES if rules is None else rules
    passed = [d for d in map(describe, sample) if not base_failed(d)]
    rank = {}
    for name, rule in rules.items():
        began = time.perf_counter()
        rejected = sum(map(rule, passed))
        cost = time.perf_counter() - began + 1e-9
        rank[name] = (-rejected / cost, cost)
    return sorted(rules, key=rank.__getitem__)


def verdict(d: Document, order: list[str]) -> str | None:
    """``base`` or the first rule in ``order`` that rejects a document, else null."""
    return "base" if base_failed(d) else next((name for name in order if RULES[name](d)), None)


def judge_quality(texts: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Base statistics and verdict of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, rejected_by``: the last is ``base``,
    the rule that rejected the document, or null. A null or empty text has no
    words and fails. Every row is judged on its own, so repeated rows and ids
    stay. ``sample_documents`` bounds the rows on which rules are timed.
    """
    rows = texts.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = cascade_order([r["text"] for r in rows.select("text").limit(sample_documents).toLocalIterator()])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            out = []
            for text in batch.column("text").to_pylist():
                d = describe(text)
                by = verdict(d, order)
                out.append((len(d.words), *d[2:], by == "base", by is None, by))
            columns = zip(*out, strict=True)
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names
            )

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by"]
    kind = rows.schema["doc_id"].dataType.simpleString()
    return map_batches(
        rows,
        judge,
        f"doc_id {kind}, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean, rejected_by string",
    )


def drop_rejected(texts: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The rows of ``texts`` that :func:`judge_quality` keeps, with all their columns."""
    sample = texts.select(F.coalesce("text", F.lit("")).alias("text")).limit(sample_documents)
    order = cascade_order([r["text"] for r in sample.toLocalIterator()])

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            judged = [verdict(describe(text or ""), order) is None for text in batch.column("text").to_pylist()]
            yield batch.filter(pa.array(judged))

    return map_batches(texts, passing, texts.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document of the corpus."""
    return judge_quality(documents(spark, tables_dir))
