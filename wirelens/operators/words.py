"""Archive word streams.

Each archive file is one text: its lines joined by ``\\n``, markup included.
Cleaning deletes ``&lt;`` and then every character but ASCII letters and the
space, so a line break glues the words on either side of it - and a line with
no letters or spaces at all glues its neighbours. A word is a run of two or
more letters in the cleaned file text, lower-cased; stop words are dropped.

The text of a whole file is never built, but that of a block of consecutive
lines is: all its words but the first and the last are complete. Those two may
go on in the neighbouring blocks, so they are joined through a small table
with one row per block. The lines themselves are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wirelens.functions.text import corpus_clean, drop_trailing_cr
from wirelens.operators.joins import join_lookup
from wirelens.operators.ordered import BLOCK, FILE, LINE_NO

MIN_WORD = 2
#: Consecutive line numbers whose text a task holds at a time.
BLOCK_LINES = 1 << 12
#: Place of a block's last word, behind all others.
_LAST = (1 << 31) - 1


def block_texts(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """``file_name, block, text``: the lines of each block joined by ``\\n``; a repeated line counts once."""
    line = F.struct(LINE_NO, drop_trailing_cr("line").alias("line"))
    blocks = lines.groupBy(FILE, F.floor(F.col(LINE_NO) / block_lines).alias(BLOCK)).agg(F.sort_array(F.collect_set(line)).alias("_lines"))
    return blocks.select(FILE, BLOCK, F.array_join(F.transform("_lines", lambda s: s["line"]), "\n").alias("text"))


def raw_words(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Every word of every file before stop-word removal.

    Columns: ``source_file, word, block, pos``; ordering by ``(block, pos)``
    gives the file's word sequence.
    """
    texts = block_texts(lines, block_lines)
    # Cleaning keeps spaces and what stands between them apart, so a text can be cut at spaces first.
    head, tail = F.substring_index("text", " ", 1), F.substring_index("text", " ", -1)
    spaced = F.instr("text", " ") > 0
    between = F.col("text").substr(F.length(head) + 2, F.length("text") - F.length(head) - F.length(tail) - 2)
    inner = texts.where(spaced).select(FILE, BLOCK, F.posexplode(F.split(corpus_clean(between), " ")).alias("pos", "word"))
    inner = inner.select(FILE, BLOCK, (F.col("pos") + 1).alias("pos"), "word")

    # A fragment goes on in all later ones up to the next space.
    ends = texts.select(FILE, BLOCK, spaced.cast("int").alias("_spaced"), corpus_clean(head).alias("_head"), corpus_clean(tail).alias("_tail"))
    earlier = Window.partitionBy(FILE).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("_word", F.coalesce(F.sum("_spaced").over(earlier), F.lit(0)))
    first = F.struct(F.col("_word").alias("number"), F.lit(0).alias("pos"), F.col("_head").alias("part"))
    last = F.struct((F.col("_word") + 1).alias("number"), F.lit(_LAST).alias("pos"), F.col("_tail").alias("part"))
    parts = ends.select(FILE, BLOCK, F.explode(F.when(F.col("_spaced") == 1, F.array(first, last)).otherwise(F.array(first))).alias("f")).where("f.part != ''")
    glued = parts.groupBy(FILE, "f.number").agg(F.sort_array(F.collect_list(F.struct(BLOCK, "f.pos", "f.part"))).alias("_parts"))
    glued = glued.select(FILE, F.col("_parts")[0][BLOCK].alias(BLOCK), F.col("_parts")[0]["pos"].alias("pos"), F.array_join(F.transform("_parts", lambda s: s["part"]), "").alias("word"))

    words = inner.unionByName(glued).where(F.length("word") >= MIN_WORD)
    return words.select(F.col(FILE).alias("source_file"), F.lower("word").alias("word"), BLOCK, "pos")


def kept_words(lines: DataFrame, stop: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """:func:`raw_words` without stop words (a size-checked broadcast anti-join)."""
    return join_lookup(raw_words(lines, block_lines), stop.select("word"), "word", "left_anti")


def counts(words: DataFrame) -> DataFrame:
    """``word, freq`` over all files (partial aggregation before the shuffle)."""
    return words.groupBy("word").agg(F.count("*").alias("freq"))


def counts_by_file(words: DataFrame) -> DataFrame:
    """``source_file, word, freq``."""
    return words.groupBy("source_file", "word").agg(F.count("*").alias("freq"))


def statistics(freqs: DataFrame) -> DataFrame:
    """One row: vocabulary size, words seen once, most and least frequent word.

    Ties go to the first word in byte order; with no words the counts are 0
    and the extremes null.
    """
    return freqs.agg(
        F.count("*").alias("vocabulary_size"),
        F.count_if(F.col("freq") == 1).alias("hapax_count"),
        F.min_by("word", F.struct(-F.col("freq"), F.col("word"))).alias("top_word"),
        F.max("freq").alias("top_freq"),
        F.min_by("word", F.struct(F.col("freq"), F.col("word"))).alias("rare_word"),
        F.min("freq").alias("rare_freq"),
    )


def bigrams(words: DataFrame) -> DataFrame:
    """``first, second`` for every two neighbouring words of each file's sequence.

    Neighbours are found with a window inside line blocks; the last word of a
    block pairs with the first word of the next block that has words, found
    from a small table with one row per block.
    """
    w = Window.partitionBy("source_file", BLOCK).orderBy("pos")
    x = words.withColumn("_next", F.lead("word").over(w))
    inside = x.where(F.col("_next").isNotNull()).select(
        F.col("word").alias("first"), F.col("_next").alias("second")
    )
    ends = words.groupBy("source_file", BLOCK).agg(F.min_by("word", "pos").alias("_first"), F.max_by("word", "pos").alias("_last"))
    wb = Window.partitionBy("source_file").orderBy(BLOCK)
    across = ends.select(
        F.col("_last").alias("first"), F.lead("_first").over(wb).alias("second")
    ).where(F.col("second").isNotNull())
    return inside.unionByName(across)
