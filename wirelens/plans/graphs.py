"""Similarity and graph jobs over article bodies and headlines.

* near-duplicate article pairs and clusters (exact set-similarity join on
  5-word shingles, then connected components);
* keyword centrality (weighted PageRank on the body word-adjacency graph);
* lexicon expansion (polarity propagated over headline co-occurrence).
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.operators.ordered import DEFAULT_BLOCK_LINES
from wirelens.operators.similarity import connected_components, similar_pairs
from wirelens.plans.archive import article_words
from wirelens.plans.headlines import headline_word_cooccurrence, lexicon_load
from wirelens.session import staged

KEY = ["source_file", "news_no"]
SHINGLE = 5


def body_sequences(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """``source_file, news_no, words``: each body's kept words in order."""
    return article_words(spark, tables_dir, block_lines).where(F.size("words") > 0)


def shingle_sets(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES
) -> DataFrame:
    """``source_file, news_no, elems``: distinct 64-bit hashes of each body's 5-word runs."""
    seq = body_sequences(spark, tables_dir, block_lines).where(F.size("words") >= SHINGLE)
    runs = F.transform(
        F.sequence(F.lit(1), F.size("words") - (SHINGLE - 1)),
        lambda i: F.xxhash64(F.array_join(F.slice("words", i, SHINGLE), " ")),
    )
    return seq.select(*KEY, F.array_distinct(runs).alias("elems"))


def near_duplicate_articles(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES, threshold: float = 0.9
) -> DataFrame:
    """Every pair of articles whose shingle sets have Jaccard similarity >= 0.9.

    The similarity join runs on distinct sets; its pairs are then expanded to
    the articles that hold them, so copies add no candidates.
    """
    holders, distinct_sets = _distinct_sets(shingle_sets(spark, tables_dir, block_lines))
    p = similar_pairs(distinct_sets, KEY, threshold).select(
        F.struct(F.col("a_source_file").alias("f"), F.col("a_news_no").alias("n")).alias("rep_a"),
        F.struct(F.col("b_source_file").alias("f"), F.col("b_news_no").alias("n")).alias("rep_b"),
        "jaccard",
    )
    same = holders.where("node != rep").select(F.col("rep").alias("rep_a"), F.col("rep").alias("rep_b"), F.lit(1.0).alias("jaccard"))
    side = lambda s: holders.select(F.col("rep").alias(f"rep_{s}"), F.col("node").alias(s))
    pairs = p.unionByName(same.distinct()).join(side("a"), "rep_a").join(side("b"), "rep_b")
    pairs = pairs.where("rep_a != rep_b or a < b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "jaccard")
    return pairs.select(
        F.col("a.f").alias("a_file"), F.col("a.n").alias("a_news_no"), F.col("b.f").alias("b_file"), F.col("b.n").alias("b_news_no"), "jaccard"
    )


def _distinct_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``node, rep`` of every article, and the distinct sets under the smallest key that holds them.

    Sets are told apart by a 128-bit digest, so whole sets aren't shuffled.
    """
    node = F.struct(F.col("source_file").alias("f"), F.col("news_no").alias("n"))
    sets = staged(sets.withColumn("digest", F.unhex(F.md5(F.array_join("elems", ",")))), "shingle_sets")
    reps = sets.groupBy("digest").agg(F.min(node).alias("rep"))
    holders = staged(sets.select(node.alias("node"), "digest").join(reps, "digest").select("node", "rep"), "set_holders")
    copies = holders.where("node != rep").select(F.col("node.f").alias("source_file"), F.col("node.n").alias("news_no"))
    return holders, sets.drop("digest").join(copies, KEY, "left_anti")


def near_duplicate_clusters(
    spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES, threshold: float = 0.8
) -> DataFrame:
    """Articles grouped through chains of near-duplicate links (Jaccard >= 0.8).

    Articles with identical shingle sets are collapsed first to their
    smallest key and linked to it directly, so a body repeated many times
    costs one row per copy instead of a pair per two copies; the similarity
    join then runs on the distinct sets only.
    """
    holders, distinct_sets = _distinct_sets(shingle_sets(spark, tables_dir, block_lines))
    copies = holders.where("node != rep").select(F.col("node").alias("src"), F.col("rep").alias("dst"))
    p = similar_pairs(distinct_sets, KEY, threshold)
    near = p.select(
        F.struct(F.col("a_source_file").alias("f"), F.col("a_news_no").alias("n")).alias("src"),
        F.struct(F.col("b_source_file").alias("f"), F.col("b_news_no").alias("n")).alias("dst"),
    )
    comp = connected_components(spark, near.unionByName(copies))
    sized = comp.join(
        comp.groupBy("component").agg(F.count("*").alias("cluster_size")), "component"
    )
    return sized.select(
        F.col("node.f").alias("source_file"),
        F.col("node.n").alias("news_no"),
        F.col("component.f").alias("cluster_file"),
        F.col("component.n").alias("cluster_news_no"),
        "cluster_size",
    )


def keyword_rank(
    spark: SparkSession,
    tables_dir: str,
    block_lines: int = DEFAULT_BLOCK_LINES,
    top: int = 100,
    damping: float = 0.85,
    tol: float = 1e-12,
) -> DataFrame:
    """Top body words by weighted PageRank on the word-adjacency graph.

    Each round is one join of the edges with the scores and one
    aggregation; scores are written each round, and the loop stops when
    no score moves by more than ``tol``.
    """
    seq = body_sequences(spark, tables_dir, block_lines)
    steps = seq.select(
        F.explode(
            F.arrays_zip(
                F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))).alias("u"),
                F.slice("words", 2, F.size("words")).alias("w"),
            )
        ).alias("p")
    ).select("p.u", "p.w").where(F.col("u") != F.col("w"))
    # Each edge is counted in one direction and then turned round.
    edges = steps.groupBy(F.least("u", "w").alias("u"), F.greatest("u", "w").alias("w")).agg(F.count("*").alias("weight"))
    edges = staged(edges, "word_edges")
    weights = edges.unionByName(edges.select(F.col("w").alias("u"), F.col("u").alias("w"), "weight"))
    out_w = staged(weights.groupBy("u").agg(F.sum("weight").alias("_wu")), "word_weights")
    nodes = out_w.select(F.col("u").alias("word"), "_wu")
    v = nodes.count()
    if v == 0:
        return spark.createDataFrame([], "rank int, word string, score double")
    base = (1.0 - damping) / v
    scores = staged(nodes.select("word", "_wu", F.lit(1.0 / v).alias("score")), "word_scores")
    while True:
        # Written scores have a known size, so they go to the edges and the edges stay where they are.
        given = scores.select(F.col("word").alias("u"), (F.col("score") / F.col("_wu")).alias("_share"))
        got = weights.join(given, "u").groupBy(F.col("w").alias("word")).agg((F.lit(base) + F.lit(damping) * F.sum(F.col("_share") * F.col("weight"))).alias("score"))
        nxt = staged(got.join(nodes, "word").select("word", "_wu", "score"), "word_scores")
        delta = nxt.join(scores.select("word", F.col("score").alias("_old")), "word").agg(
            F.max(F.abs(F.col("score") - F.col("_old"))).alias("d")
        ).first()["d"]
        scores = nxt
        if delta is not None and delta <= tol:
            break
    ranked = scores.orderBy(F.col("score").desc(), "word").limit(top)
    w = Window.orderBy(F.col("score").desc(), "word")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "word", "score")


def lexicon_expansion(
    spark: SparkSession,
    tables_dir: str,
    block_lines: int = DEFAULT_BLOCK_LINES,
    min_support: int = 2,
    min_score: float = 0.5,
) -> DataFrame:
    """New opinion words: polarity propagated from the lexicon over headline co-occurrence.

    A word outside the lexicon scores the co-occurrence-weighted mean sign of
    its labelled neighbours; words with enough support and a clear sign join
    the labelled set, and the step repeats until it adds no word. Output: ``word, polarity, score,
    support, round`` for the added words.
    """
    pairs = headline_word_cooccurrence(spark, tables_dir, block_lines)
    nb = pairs.select(F.col("word_a").alias("w"), F.col("word_b").alias("n"), "headlines").unionByName(
        pairs.select(F.col("word_b").alias("w"), F.col("word_a").alias("n"), "headlines")
    ).checkpoint()
    labelled = lexicon_load(spark, tables_dir).select(
        F.col("word").alias("n"), F.col("weight").cast("double").alias("sign"), F.lit(0).alias("round")
    )
    added = None
    for r in itertools.count(1):
        x = nb.join(labelled.select("n", "sign"), "n").join(
            labelled.select(F.col("n").alias("w")), "w", "left_anti"
        )
        s = x.groupBy("w").agg(
            (F.sum(F.col("sign") * F.col("headlines")) / F.sum("headlines")).alias("score"),
            F.sum("headlines").alias("support"),
        ).where((F.col("support") >= min_support) & (F.abs("score") >= min_score))
        new = s.select(
            F.col("w").alias("word"),
            F.when(F.col("score") > 0, "positive").otherwise("negative").alias("polarity"),
            "score",
            F.col("support").cast("bigint"),
            F.lit(r).alias("round"),
        ).checkpoint()
        added = new if added is None else added.unionByName(new)
        if new.isEmpty():
            return added
        labelled = labelled.unionByName(
            new.select(F.col("word").alias("n"), F.signum("score").alias("sign"), "round")
        )
