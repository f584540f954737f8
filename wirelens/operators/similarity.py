"""Set-similarity join and connected components on DataFrames.

Near-duplicate search uses prefix filtering, an exact all-pairs method: order
every set's elements by a global order (rarest first), and keep a prefix of
``|A| - ceil(t * |A|) + 1`` elements. Two sets with Jaccard similarity at
least ``t`` always share an element of their prefixes, so joining on prefix
elements finds every such pair, and each candidate is then verified exactly.
Rare-first order keeps the join keys selective even when some shingles are
very common. Behind the first element that two sets share lie all others, so
pairs that meet too late in either set, as texts from one template do, are
left out before they are counted as candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.session import checkpoint_root, staged


def similar_pairs(sets: DataFrame, key: list[str], threshold: float) -> DataFrame:
    """Pairs of rows whose element sets have Jaccard similarity >= ``threshold``.

    ``sets`` has the ``key`` columns and ``elems`` (an array of distinct
    BIGINT element ids). Returns ``a_<key>``, ``b_<key>`` (with a < b) and
    the exact ``jaccard``.
    """
    n = F.size("elems")
    one = sets.select(*key, n.alias("_n"), F.explode("elems").alias("e"))
    # Elements of one set alone come first in its order and never meet another, so only the others are looked at.
    freq = staged(one.groupBy("e").agg(F.count("*").alias("_df")).where("_df > 1"), "shared_elements")
    shared = one.join(freq, "e").groupBy(*key, "_n").agg(F.array_sort(F.collect_list(F.struct("_df", "e"))).alias("_o"))
    prefix_len = F.col("_n") - F.ceil(F.lit(threshold) * F.col("_n")) + 1
    pref = shared.select(*key, "_n", (F.col("_n") - F.size("_o")).alias("_alone"), prefix_len.alias("_prefix"), F.posexplode("_o").alias("_at", "_s"))
    pref = pref.withColumn("_at", F.col("_at") + F.col("_alone")).where("_at < _prefix").select(*key, "_n", "_at", F.col("_s.e").alias("e"))
    pref = staged(pref, "set_prefixes")
    left = F.col("_n") - F.col("_at")  # elements from this one on
    a = pref.select(*[F.col(k).alias(f"a_{k}") for k in key], F.col("_n").alias("_na"), left.alias("_la"), "e")
    b = pref.select(*[F.col(k).alias(f"b_{k}") for k in key], F.col("_n").alias("_nb"), left.alias("_lb"), "e")
    order_ab = F.struct(*[F.col(f"a_{k}") for k in key]) < F.struct(*[F.col(f"b_{k}") for k in key])
    # Length filter: J >= t needs t * |A| <= |B| <= |A| / t.
    fits = (F.col("_nb") >= F.lit(threshold) * F.col("_na")) & (
        F.col("_na") >= F.lit(threshold) * F.col("_nb")
    )
    # J >= t also needs t * (|A| + |B|) / (1 + t) shared elements, all of them from the first one on.
    enough = F.least("_la", "_lb") * (1 + threshold) >= F.lit(threshold) * (F.col("_na") + F.col("_nb")) - 1e-6
    cand = a.join(b, "e").where(order_ab & fits & enough).select(
        *[f"a_{k}" for k in key], *[f"b_{k}" for k in key]
    ).distinct()
    sa = sets.select(*[F.col(k).alias(f"a_{k}") for k in key], F.col("elems").alias("_ea"))
    sb = sets.select(*[F.col(k).alias(f"b_{k}") for k in key], F.col("elems").alias("_eb"))
    v = cand.join(sa, [f"a_{k}" for k in key]).join(sb, [f"b_{k}" for k in key])
    inter = F.size(F.array_intersect("_ea", "_eb"))
    union = F.size("_ea") + F.size("_eb") - inter
    v = v.withColumn("jaccard", inter / union)
    return v.where(F.col("jaccard") >= threshold).select(
        *[f"a_{k}" for k in key], *[f"b_{k}" for k in key], "jaccard"
    )


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` for an undirected edge list ``src, dst`` of comparable ids.

    A component is named by its smallest node. Each round links every node's
    larger neighbours to its smallest one (large star), then does the same for
    the smaller neighbours (small star), which roughly halves the depth of the
    remaining trees; it ends when a round changes nothing, so chains of any
    length stay whole. Rounds are checkpointed to the session's checkpoint
    folder, so a lost executor repeats one round only.
    """
    checkpoint_root(spark)

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))

    def fingerprint(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = edges.where("src is not null and dst is not null and src != dst")
    pairs = pairs.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct().checkpoint()
    before, now = None, fingerprint(pairs)
    while now != before:
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = smallest(large)
        small = large.join(low, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = small.unionByName(low.select("a", F.col("m").alias("b"))).distinct().checkpoint()
        before, now = now, fingerprint(pairs)
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
