"""Set forms that headlines and report lines follow, such as ``* SEES # QTR LOSS``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.operators.ordered import DEFAULT_BLOCK_LINES
from wirelens.plans.headlines import select_headlines
from wirelens.session import staged
from wirelens.sources import tables

#: Lines that must follow a template.
LEAST = 5
#: A word belongs to a template if it takes this share of its place near the same other word.
SHARE = 0.2


def find_templates(texts: DataFrame, least: int = LEAST, share: float = SHARE) -> DataFrame:
    """``kind, template, slots, lines, example`` of the forms that ``kind, text`` follow.

    Texts are compared word by word with those of the same kind and number of
    words. Digits become ``#``. A word stays if it takes up at least ``share``
    of its place among the texts with the same word one or two places before
    it, or after it, in ``least`` texts or more; any other word becomes the slot
    ``*``. Two places reach over a slot between fixed words. The share
    doesn't depend on the size of the archive. A template has at least as many
    words without digits as other places, and ``lines`` texts that follow it.
    Null and empty texts follow none.
    """
    shape = F.regexp_replace("text", r"[0-9]+(?:[.,/:-]*[0-9]+)*", "#")
    words = F.regexp_extract_all(shape, F.lit(r"[^ \t-\r]+"), F.lit(0))
    forms = texts.select("kind", words.alias("words"), "text").where(F.size("words") > 1)
    forms = forms.groupBy("kind", "words").agg(F.count("*").alias("lines"), F.min("text").alias("example"))
    # The numbers must not change when a task is repeated, so the table is written first.
    forms = staged(forms.withColumn("id", F.monotonically_increasing_id()), "text_forms")

    place = ["kind", "size", "at", "gap"]
    # How many texts have a word in a place; rarer ones are in no pair that counts.
    cells = forms.select("kind", F.size("words").alias("size"), "lines", F.posexplode("words").alias("at", "word"))
    cells = cells.groupBy("kind", "size", "at", "word").agg(F.sum("lines").alias("n")).where(F.col("n") >= least)
    cells = staged(cells, "words_in_place")
    near = "transform(slice(words, 1, greatest(0, size(words) - {0})), (w, i) -> struct(i as at, {0} as gap, w as first, words[i + {0}] as second))"
    pairs = forms.select("id", "kind", F.size("words").alias("size"), "lines", F.inline(F.concat(*(F.expr(near.format(gap)) for gap in (1, 2)))))
    counts = staged(pairs.groupBy(*place, "first", "second").agg(F.sum("lines").alias("n")).where(F.col("n") >= least), "frequent_pairs")
    after = cells.select("kind", "size", "at", F.col("word").alias("first"), F.col("n").alias("n_first"))
    before = cells.select("kind", "size", F.col("at").alias("_to"), F.col("word").alias("second"), F.col("n").alias("n_second"))
    ties = counts.withColumn("_to", F.col("at") + F.col("gap"))
    ties = ties.join(after, ["kind", "size", "at", "first"]).join(before, ["kind", "size", "_to", "second"])
    stays = F.array_compact(
        F.array(F.when(F.col("n") >= share * F.col("n_second"), F.col("at")), F.when(F.col("n") >= share * F.col("n_first"), F.col("at") + F.col("gap")))
    )
    # Few pairs are left, and their written size is known: mostly they go to the texts, not the texts to them.
    ties = staged(ties.select(*place, "first", "second", stays.alias("stays")).where(F.size("stays") > 0), "word_ties")
    fixed = pairs.join(ties, [*place, "first", "second"]).groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("stays"))).alias("fixed"))

    cut = F.expr("transform(words, (w, i) -> if(contains(w, '#') or array_contains(fixed, i), w, '*'))")
    found = forms.join(fixed, "id").select("kind", cut.alias("cut"), "lines", "example")
    found = found.groupBy("kind", "cut").agg(F.sum("lines").alias("lines"), F.min("example").alias("example"))
    slots = F.size(F.filter("cut", lambda w: (w == "*") | w.contains("#")))
    return found.where((F.col("lines") >= least) & (slots > 0) & (2 * slots <= F.size("cut"))).select(
        "kind", F.array_join("cut", " ").alias("template"), slots.alias("slots"), "lines", "example"
    )


def line_templates(spark: SparkSession, tables_dir: str, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """The set forms of archive headlines (kind ``headline``) and of lines without markup (kind ``line``)."""
    titles = select_headlines(spark, tables_dir, block_lines).select(F.lit("headline").alias("kind"), F.col("title").alias("text"))
    lines = tables.wire_lines(spark, tables_dir).where(~F.contains("line", F.lit("<")))
    return find_templates(titles.unionByName(lines.select(F.lit("line").alias("kind"), F.col("line").alias("text"))))
