"""Readers for the input tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a tables
directory given by the caller. Only the columns a job uses are selected, so
the scan's ``ReadSchema`` holds just those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

WIRE_LINES = "wire_lines"
WIRE_FEED = "wire_feed"
ARTICLE_STORE = "article_store"
LEXICON_LINES = "lexicon_lines"
STOP_WORDS = "stop_words"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one Parquet table, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def wire_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines: ``file_name, line_no, line``."""
    return read_table(spark, tables_dir, WIRE_LINES, "file_name", "line_no", "line")


def lexicon_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw word-list lines: ``list_name, line_no, line``."""
    return read_table(spark, tables_dir, LEXICON_LINES, "list_name", "line_no", "line")


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word set: ``word``."""
    return read_table(spark, tables_dir, STOP_WORDS, "word")


def article_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles written by earlier loads, with their load metadata."""
    return read_table(
        spark, tables_dir, ARTICLE_STORE,
        "source_file", "news_no", "title", "body", "loaded_at", "load_id",
    )
