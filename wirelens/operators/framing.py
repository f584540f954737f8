"""Frame archive lines into news records.

A record starts at each ``<STORY`` (in line order, then by position within the
line). Openers are numbered per file from 1 (``news_no``); the text before a
file's first opener belongs to no record. Two framings are offered, as the
jobs that consume them differ:

* :func:`closed_records` joins a record's lines with ``\\n`` and cuts it at its
  first ``</STORY>``; a record without one is unclosed and runs to the next
  opener or the end of the file.
* :func:`open_records` glues lines with no separator, cuts before each opener
  and drops the leading ``<STORY``; no closer is needed.

Both number records identically, so their keys can be joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wirelens.functions.text import occurrences
from wirelens.operators.ordered import (
    BLOCK,
    DEFAULT_BLOCK_LINES,
    FILE,
    LINE_NO,
    assemble_segments,
    ordered_lines,
    running_count,
)

OPENER = "<STORY"
CLOSER = "</STORY>"


def record_pieces(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """One row per piece of a line that belongs to a record.

    A line is cut before each opener; piece 0 (the text before the line's
    first opener) continues the record opened on an earlier line, piece ``k``
    starts the line's ``k``-th opener. ``news_no`` is the file-wide rank of the
    opener the piece belongs to; preamble pieces (``news_no`` 0) are dropped.
    """
    # Only the opener count travels through the ordering windows; the line is
    # cut into pieces afterwards, so the sorted rows stay narrow.
    x = running_count(ordered_lines(lines, block_lines), occurrences("line", OPENER), "_openers_before")
    x = x.withColumn("_parts", F.split("line", OPENER, -1))
    pieces = x.select(
        FILE,
        BLOCK,
        LINE_NO,
        "_block_start",
        "_block_end",
        "_has_prev",
        "_has_next",
        "_openers_before",
        F.posexplode("_parts").alias("pos", "piece"),
    )
    return pieces.select(
        FILE,
        BLOCK,
        LINE_NO,
        "_block_start",
        "_block_end",
        "_has_prev",
        "_has_next",
        (F.col("_openers_before") + F.col("pos")).alias("news_no"),
        F.when(F.col("pos") > 0, F.concat(F.lit(OPENER), F.col("piece")))
        .otherwise(F.col("piece"))
        .alias("piece"),
    ).where(F.col("news_no") > 0)


def _runs(lines: DataFrame, sep: str, block_lines: int) -> DataFrame:
    runs = assemble_segments(record_pieces(lines, block_lines), "news_no", "piece", sep)
    return runs.select(
        F.col(FILE).alias("source_file"),
        F.col("news_no").cast("int").alias("news_no"),
        F.col("piece").alias("text"),
    )


def closed_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """``source_file, news_no, record, closed`` for every opener of every file.

    ``record`` runs from ``<STORY`` through the first ``</STORY>`` after it;
    when there is none before the next opener, the record is unclosed and its
    text runs to the next opener or the end of the file.
    """
    runs = _runs(lines, "\n", block_lines)
    end = F.instr("text", CLOSER)
    return runs.select(
        "source_file",
        "news_no",
        F.when(end > 0, F.col("text").substr(F.lit(1), end + len(CLOSER) - 1))
        .otherwise(F.col("text"))
        .alias("record"),
        (end > 0).alias("closed"),
    )


def open_records(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """``source_file, news_no, record``: lines glued, cut before each opener.

    ``record`` is the piece without its leading ``<STORY``, up to the next
    opener or the end of the file.
    """
    runs = _runs(lines, "", block_lines)
    return runs.select(
        "source_file", "news_no", F.col("text").substr(F.lit(len(OPENER) + 1), F.length("text")).alias("record")
    )
