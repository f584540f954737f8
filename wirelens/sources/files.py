"""Raw text files as line tables.

Archive files (``*.sgm``) and word-list files are read with Spark's text
source and turned into the line tables the jobs take: ``file_name, line_no,
line``. A large file is read in many splits; line numbers are exact anyway:
each split's lines are counted (one small row per split), the counts are
summed per file in split order, and every line adds its position within the
split. No task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.operators.joins import join_derived


def read_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``file_name, line_no, line`` for every line of the text files at ``paths``.

    ``file_name`` is the file's base name, or its whole path if files in several
    folders have that name; ``line_no`` counts from 1 in file order. Line breaks
    may be ``\\n``, ``\\r\\n`` or ``\\r``.
    """
    raw = spark.read.text(paths).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )
    splits = raw.groupBy("_path", "_split").agg(
        F.count("*").alias("_n"), F.min("_row").alias("_first_row")
    )
    w = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    base = F.regexp_extract("_path", r"([^/]*)$", 1)
    same = Window.partitionBy(base)
    name = F.when(F.min("_path").over(same) == F.max("_path").over(same), base).otherwise(F.col("_path"))
    offsets = splits.select(
        "_path", "_split", "_first_row", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"), name.alias("file_name")
    )
    x = join_derived(raw, offsets, ["_path", "_split"])
    return x.select(
        "file_name",
        (F.col("_before") + (F.col("_row") - F.col("_first_row")) + 1).cast("bigint").alias("line_no"),
        "line",
    )


def read_lexicon_files(spark: SparkSession, positive: str, negative: str) -> DataFrame:
    """The two opinion word lists as ``list_name, line_no, line`` rows."""
    pos = read_lines(spark, positive).select(F.lit("positive").alias("list_name"), "line_no", "line")
    neg = read_lines(spark, negative).select(F.lit("negative").alias("list_name"), "line_no", "line")
    return pos.unionByName(neg)
