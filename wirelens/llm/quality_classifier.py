"""Quality classifier that also learns from a document's site.

A linear classifier gives evidence from the text. Grouped sums of it then give
every site, and every section of a site, a posterior share of good documents,
shrunk towards the site's or the corpus's share the more, the fewer documents
there are. The strength of that prior is itself estimated from the spread
between groups (empirical Bayes).
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.tables import by_bytes, documents, map_batches, staged
from wirelens.sources.tables import read_table

#: Hashed features: distinct lower-case words, then shares of word shapes.
WORDS, SHAPES = 1 << 18, 1 << 10
#: Labelled documents that the text classifier is fitted on, at most.
MAX_LABELLED = 4000
TARGETS = ("quality", "toxic")

_LOWER, _UPPER, _DIGITS = re.compile(r"[^\W\d_A-Z]+"), re.compile("[A-Z]+"), re.compile(r"\d+")
_EDGES = re.compile(r"^\W+|\W+$")
_CODES: dict[str, int] = {}


def _code(word: str) -> int:
    """Features of a word: its hashed text without outer punctuation, and its hashed shape (``The!!`` is ``Aa!!``)."""
    shape = _DIGITS.sub("0", _UPPER.sub("A", _LOWER.sub("a", word)))
    text = _EDGES.sub("", word.lower())
    return zlib.crc32(text.encode()) % WORDS * SHAPES + zlib.crc32(shape.encode()) % SHAPES


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word features of a text, and the shape of each of its words."""
    words = text.split()
    if len(_CODES) > 500_000:
        _CODES.clear()
    for w in set(words):
        if w not in _CODES:
            _CODES[w] = _code(w)
    codes = np.fromiter(map(_CODES.__getitem__, words), np.int64, len(words))
    return np.unique(codes // SHAPES), codes % SHAPES


class TextModel(NamedTuple):
    """Linear log-odds for each target."""

    words: np.ndarray
    shapes: np.ndarray
    bias: np.ndarray

    def log_odds(self, text: str) -> np.ndarray:
        words, shapes = features(text)
        return self.words[words].sum(0) + (self.shapes[shapes].mean(0) if len(shapes) else 0) + self.bias


def fit_text_model(texts: list[str], labels: np.ndarray, rounds: int = 150) -> TextModel:
    """Logistic regression on word features scaled by their class ratios. ``labels`` has a column per target."""
    found = [features(t) for t in texts]
    rows = np.repeat(np.arange(len(found)), [len(w) for w, _ in found])
    cols = np.concatenate([w for w, _ in found]) if found else np.zeros(0, np.int64)
    shapes = np.stack([np.bincount(s, minlength=SHAPES) / max(1, len(s)) for _, s in found]) if found else np.zeros((0, SHAPES))
    word_weights, shape_weights, biases = [], [], []
    for y in labels.T.astype(float):
        hits = np.bincount(cols, y[rows], WORDS) + 0.5
        misses = np.bincount(cols, 1 - y[rows], WORDS) + 0.5
        ratio = np.log(hits / (y.sum() + 1) / (misses / ((1 - y).sum() + 1)))
        ratio[hits + misses < 4] = 0  # words of one or two documents say nothing about others
        x = ratio[cols]
        w, s, b = np.zeros(WORDS), np.zeros(SHAPES), 0.0
        seen = [np.full(WORDS, 1e-8), np.full(SHAPES, 1e-8), 1e-8]
        for _ in range(rounds):
            z = np.bincount(rows, x * w[cols], len(y)) + shapes @ s + b
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) / max(1, len(y))
            slopes = [np.bincount(cols, x * error[rows], WORDS) + 1e-5 * w, shapes.T @ error + 1e-6 * s, error.sum()]
            for k, g in enumerate(slopes):
                seen[k] = seen[k] + g * g
            w -= 0.3 * slopes[0] / np.sqrt(seen[0])
            s -= 1.0 * slopes[1] / np.sqrt(seen[1])
            b -= 0.3 * slopes[2] / np.sqrt(seen[2])
        word_weights.append(w * ratio)
        shape_weights.append(s)
        biases.append(b)
    return TextModel(np.stack(word_weights, 1).astype(np.float32), np.stack(shape_weights, 1).astype(np.float32), np.array(biases))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def group_sums(scored: DataFrame, groups: list[str], value: str, name: str) -> tuple[DataFrame, float]:
    """``{name}_n`` and ``{name}_sum`` of ``value`` in each group, and how many documents the prior above counts as.

    That is as many as the variance within groups is times that between them.
    """
    sums = scored.groupBy(*groups).agg(F.count("*").alias("_n"), F.sum(value).alias("_s"), F.sum(F.col(value) ** 2).alias("_q"))
    total = sums.agg(
        F.sum("_n").alias("n"), F.count("*").alias("g"), F.sum(F.col("_n") ** 2).alias("n2"), F.sum("_s").alias("s"),
        F.sum(F.col("_s") ** 2 / F.col("_n")).alias("between"), F.sum("_q").alias("q"),
    ).first()
    n, g = total["n"] or 1, total["g"]
    within = max(1e-9, ((total["q"] or 0) - (total["between"] or 0)) / max(1, n - g))
    spread = ((total["between"] or 0) - (total["s"] or 0) ** 2 / n - (g - 1) * within) / max(1e-9, n - (total["n2"] or 0) / n)
    return sums.select(*groups, F.col("_n").alias(f"{name}_n"), F.col("_s").alias(f"{name}_sum")), min(1e6, max(1.0, within / max(1e-9, spread)))


def _share_of_others(name: str, value: str, weight: float, prior: Column) -> Column:
    """Posterior mean of ``value`` in a document's group without the document itself, shrunk towards ``prior``."""
    return (F.col(f"{name}_sum") - F.col(value) + weight * prior) / (F.col(f"{name}_n") - 1 + weight)


def classify(texts: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Quality of every document from its text, its site and its section.

    ``texts`` has ``doc_id, text, site, section``; ``labels`` has ``doc_id,
    quality, toxic`` (1 or 0; other rows are ignored). The text model is
    fitted on at most ``max_labelled`` labelled documents, spread over all ids
    by hash; everything else uses all documents. Returns ``doc_id,
    text_quality, site_share, section_share, quality, toxic, kept``. The shares are
    those of the other documents there, so no text counts twice. A document is kept if ``quality`` is at least and ``toxic`` under 0.5. A null text
    counts as empty; null sites and sections form groups of their own. Without
    labels, every score is 0.5 or near it.
    """
    rows = texts.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("site").cast("string"), F.lit("")).alias("site"), F.coalesce(F.col("section").cast("string"), F.lit("")).alias("section"),
    )
    marked = labels.select("doc_id", *TARGETS).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    sample = rows.select("doc_id", "text").join(F.broadcast(marked), "doc_id").toPandas()  # bounded by max_labelled
    model = fit_text_model(sample["text"].tolist(), sample[list(TARGETS)].to_numpy())
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches):
            odds = np.stack([sent.value.log_odds(t) for t in batch.column("text").to_pylist()])
            share = 1 / (1 + np.exp(-np.clip(odds, -9, 9)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("site"), batch.column("section"), pa.array(share[:, 0]), pa.array(share[:, 1])],
                ["doc_id", "site", "section", "text_quality", "toxic"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    scored = staged(map_batches(rows, score, f"doc_id {kind}, site string, section string, text_quality double, toxic double"), "text_scores")
    overall = F.lit(scored.agg(F.coalesce(F.avg("text_quality"), F.lit(0.5))).first()[0])
    sites, site_weight = group_sums(scored, ["site"], "text_quality", "site")
    sections, section_weight = group_sums(scored, ["site", "section"], "text_quality", "section")
    judged = scored.join(sections.join(sites, "site"), ["site", "section"])
    judged = judged.withColumn("site_share", _share_of_others("site", "text_quality", site_weight, overall))
    judged = judged.withColumn("section_share", _share_of_others("section", "text_quality", section_weight, F.col("site_share")))
    # The text's log-odds assume the corpus's share of good documents; the section's takes its place.
    odds = _logit(F.col("text_quality")) + _logit(F.col("section_share")) - _logit(overall)
    judged = judged.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return judged.select(
        "doc_id", "text_quality", "site_share", "section_share", "quality", "toxic",
        ((F.col("quality") >= 0.5) & (F.col("toxic") < 0.5)).alias("kept"),
    )


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with its source as site and its language as section."""
    texts = documents(spark, tables_dir).select("doc_id", "text", F.col("source").alias("site"), F.col("lang").alias("section"))
    return classify(texts, read_table(spark, tables_dir, "labels"))
