"""Token counts of whole documents."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wirelens.llm.segments import piece_counter
from wirelens.llm.tables import by_bytes, documents, map_batches


def count_tokens(texts: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id_column>, n_bytes, n_tokens``: UTF-8 bytes and SentencePiece tokens of each text.

    Only lengths leave the Python workers. Batches are balanced by bytes, and
    texts are cut where no token can span, so a text of any length is counted
    whole. A null text counts as empty (0 bytes, 0 tokens); null or repeated
    ids are kept, one output row per input row. No begin, end or other special
    tokens are added.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_path)
        for batch in by_bytes(batches):
            n = [sum(values) for values in counter.values(batch.column("text").to_pylist())]
            size = pc.cast(pc.binary_length(batch.column("text")), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), size, pa.array(n, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = texts.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, count, f"id {kind}, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_column)


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, context_tokens: int = 4096
) -> DataFrame:
    """Tokens of every document, and whether it exceeds a model's context of ``context_tokens``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(documents(spark, tables_dir), os.path.join(folder, "piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > context_tokens)
