"""Inputs, staged tables and Arrow batches shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wirelens.session import WIDE_ROWS, send_library, staged
from wirelens.sources.tables import read_table

#: Bytes of text that a task holds as Python objects at a time.
BATCH_BYTES = 4 << 20
__all__ = ["WIDE_ROWS", "by_bytes", "documents", "map_batches", "staged"]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: ``doc_id, text, lang, source, n_chars``."""
    return read_table(spark, tables_dir, "documents")


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` that also sends this library to the executors.

    Executors then need pyarrow and the tokenizer libraries, but no copy of
    this package. Python workers outlive their tasks, so each task gives the
    memory that Arrow has freed back to the system when it ends.
    """

    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()

    send_library(df.sparkSession)
    return df.mapInArrow(released, schema)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes in each.

    A single value larger than the limit gets a batch of its own. Empty
    batches are dropped.
    """
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = pc.cumulative_sum(pc.fill_null(pc.cast(pc.binary_length(batch.column(column)), pa.int64()), 0)).to_numpy()
        first, done = 0, 0
        while first < batch.num_rows:
            last = max(first + 1, int(ends.searchsorted(done + limit, side="right")))
            yield batch.slice(first, last - first)
            first, done = last, int(ends[last - 1])
