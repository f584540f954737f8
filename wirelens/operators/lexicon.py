"""Opinion word lists: from raw list lines to one weighted entry per word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITIVE = "positive"
NEGATIVE = "negative"


def entries(lines: DataFrame) -> DataFrame:
    """``list_name, line_no, word`` for the entry lines of the lists.

    Header lines start with ``;`` and a blank line ends the header; entries
    are kept exactly as written, spaces and case included.
    """
    return lines.where(~F.col("line").startswith(";") & (F.col("line") != "")).select(
        "list_name", "line_no", F.col("line").alias("word")
    )


def lexicon(lines: DataFrame) -> DataFrame:
    """``word, weight``: +1 for a positive entry, -1 for a negative one.

    An entry on both lists is positive; an entry repeated in a list counts once.
    """
    e = entries(lines)
    return e.groupBy("word").agg(
        F.max(F.when(F.col("list_name") == POSITIVE, 1).otherwise(-1)).cast("int").alias("weight")
    )


def audit(lines: DataFrame) -> DataFrame:
    """Entries that are repeated, on both lists, or unreachable by any token."""
    e = entries(lines)
    per_list = e.groupBy("list_name", "word").agg(F.count("*").alias("occurrences"))
    lists_of_word = per_list.groupBy("word").agg(F.count("*").alias("_lists"))
    x = per_list.join(lists_of_word, "word")
    issues = F.array_compact(
        F.array(
            F.when(F.col("occurrences") > 1, F.lit("repeated")),
            F.when(F.col("_lists") > 1, F.lit("in_both")),
            F.when(~F.col("word").rlike(r"^[a-z]+\z"), F.lit("unreachable")),
        )
    )
    return x.select(
        "list_name", "word", F.explode(issues).alias("issue"), F.col("occurrences").cast("bigint")
    )
