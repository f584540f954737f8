"""Per-file order over a line table, without sending a whole file to one task.

Archive files can be very unequal in size (one file may hold a large share of
all lines), so nothing here partitions by file alone. Lines are grouped into
blocks of consecutive ``line_no`` values; each block is sorted on its own, and
per-file running totals are completed with a small table of block totals.

The typical plan is one shuffle of the line table by ``(file_name, block)``
followed only by shuffles of block-level or boundary-level rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wirelens.functions.text import drop_trailing_cr

FILE = "file_name"
LINE_NO = "line_no"
BLOCK = "block"

#: Default number of consecutive line numbers per block. A block is the unit a
#: single task sorts, so it bounds per-task memory however large a file is.
DEFAULT_BLOCK_LINES = 1 << 16


def ordered_lines(lines: DataFrame, block_lines: int = DEFAULT_BLOCK_LINES) -> DataFrame:
    """Archive lines, each ``(file_name, line_no)`` once, trailing ``\\r`` removed.

    Repeated rows (same file and line number) are copies, so one is kept. The
    result is hash-partitioned by ``(file_name, block)``, which the later
    window and aggregation steps reuse without another exchange.
    """
    blocked = lines.select(
        F.col(FILE),
        F.col(LINE_NO),
        F.floor(F.col(LINE_NO) / F.lit(block_lines)).cast("bigint").alias(BLOCK),
        drop_trailing_cr("line").alias("line"),
    )
    # One shuffle by (file, block); the copies of a line meet in the same task
    # and are collapsed by a hash aggregate there, with no further exchange.
    return (
        blocked.repartition(FILE, BLOCK)
        .groupBy(FILE, BLOCK, LINE_NO)
        .agg(F.first("line").alias("line"))
    )


def running_count(df: DataFrame, amount: Column | str, name: str = "before") -> DataFrame:
    """Add the per-file sum of ``amount`` over all earlier lines (exclusive).

    ``df`` must carry ``file_name``, ``block`` and ``line_no`` (one row per
    line). Besides ``name`` it adds the block boundary markers that
    :func:`assemble_segments` needs:

    * ``_block_start`` - the running count at the first line of the block;
    * ``_block_end`` - the running count after its last line;
    * ``_has_prev`` / ``_has_next`` - whether the file has earlier / later blocks.

    Within a block the sum is a window over ``line_no``; across blocks it is a
    window over the block totals, which hold one row per block.
    """
    return running(df, amount, name, "sum")


def running(
    df: DataFrame,
    amount: Column | str,
    name: str,
    how: str = "sum",
    group: str = FILE,
    block: str = BLOCK,
    order: str | list[str] = LINE_NO,
) -> DataFrame:
    """Per-``group`` running ``sum`` or ``max`` of ``amount`` over earlier rows.

    Rows are ordered by ``order`` within ``group`` and ``block`` must be a
    non-decreasing function of ``order`` (a fixed-width range of it). The
    value excludes the current row; with no earlier rows a sum is 0 and a max
    is null.
    """
    amount_col = F.col(amount) if isinstance(amount, str) else amount
    agg = F.sum if how == "sum" else F.max
    x = df.withColumn("_amount", amount_col.cast("bigint") if how == "sum" else amount_col)
    orders = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(group, block).orderBy(*orders).rowsBetween(Window.unboundedPreceding, -1)
    local = x.withColumn("_local_before", agg("_amount").over(w))
    totals = x.groupBy(group, block).agg(agg("_amount").alias("_block_total"))
    wb = Window.partitionBy(group).orderBy(block)
    offsets = totals.select(
        group,
        block,
        agg("_block_total").over(wb.rowsBetween(Window.unboundedPreceding, -1)).alias("_block_start"),
        F.col("_block_total"),
        F.lag(block).over(wb).isNotNull().alias("_has_prev"),
        F.lead(block).over(wb).isNotNull().alias("_has_next"),
    )
    if how == "sum":
        offsets = offsets.withColumn("_block_start", F.coalesce("_block_start", F.lit(0)))
        offsets = offsets.withColumn("_block_end", F.col("_block_start") + F.col("_block_total"))
        combined = F.col("_block_start") + F.coalesce("_local_before", F.lit(0))
    else:
        offsets = offsets.withColumn("_block_end", F.greatest("_block_start", "_block_total"))
        combined = F.greatest("_block_start", "_local_before")
    return (
        local.join(offsets, [group, block])
        .withColumn(name, combined)
        .drop("_amount", "_local_before", "_block_total")
    )


def assemble_segments(
    pieces: DataFrame,
    key: str,
    text: str,
    sep: str,
    order: tuple[str, ...] = (LINE_NO,),
    extra: dict[str, tuple[Column, object]] | None = None,
) -> DataFrame:
    """Concatenate text pieces that share a per-file segment number ``key``.

    ``pieces`` carries ``file_name``, ``block``, the ``order`` columns, ``key``,
    ``text`` and the boundary markers added by :func:`running_count`. Pieces
    are joined with ``sep`` in ``order``.

    Segments that lie inside one block are assembled where the block already
    is, with no shuffle. Only the segments that cross a block boundary - at
    most the first and the last of each block - are shuffled and merged.
    Returns ``file_name``, ``key``, ``text`` and the ``extra`` aggregates
    (named aggregate columns over the pieces, which must combine across
    blocks with ``min``/``max``/``sum`` semantics given as ``(agg, merge)``).
    """
    extra = extra or {}
    sort_key = F.struct(*[F.col(c) for c in order], F.col(text).alias("_t"))
    crosses = (
        (F.col(key) == F.col("_block_start")) & F.col("_has_prev")
    ) | ((F.col(key) == F.col("_block_end")) & F.col("_has_next"))

    def join_sorted(items: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(items), lambda s: s["_t"]), sep)

    partial = pieces.groupBy(FILE, BLOCK, key).agg(
        F.collect_list(sort_key).alias("_items"),
        F.first(crosses).alias("_crosses"),
        *[agg.alias(name) for name, (agg, _) in extra.items()],
    )
    inside = partial.where(~F.col("_crosses")).select(
        FILE, key, join_sorted(F.col("_items")).alias(text), *extra.keys()
    )
    merged = (
        partial.where(F.col("_crosses"))
        .groupBy(FILE, key)
        .agg(
            F.flatten(F.collect_list("_items")).alias("_items"),
            *[merge(F.col(name)).alias(name) for name, (_, merge) in extra.items()],
        )
        .select(FILE, key, join_sorted(F.col("_items")).alias(text), *extra.keys())
    )
    return inside.unionByName(merged)
