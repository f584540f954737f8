"""Joins against lookup tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup table, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def join_lookup(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with a lookup table read from storage (stop words, lexicon).

    The lookup table is counted first and broadcast only when it has at most
    ``max_rows`` rows; above that the join is left to the planner (a shuffle
    join), so a lookup table that grows never turns into an oversized
    broadcast. Use it for tables that are cheap to count; for tables derived
    from the data use :func:`join_derived`.
    """
    side = F.broadcast(small) if small.count() <= max_rows else small
    return big.join(side, on, how)


def join_derived(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with a table computed from the data (vocabulary, ranks, offsets).

    Counting such a table would run its whole lineage an extra time, so the
    choice is made by adaptive execution instead: once the smaller side's
    shuffle is materialised, its measured size decides between a broadcast
    (under ``spark.sql.adaptive.autoBroadcastJoinThreshold``) and a
    sort-merge join.
    """
    return big.join(small, on, how)
