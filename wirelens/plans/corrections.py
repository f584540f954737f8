"""What the corrections of stored articles changed in their texts."""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wirelens.plans.store import KEY, article_versions
from wirelens.sources import tables

_PIECES = re.compile(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_EDITS = "pieces_removed int, pieces_added int, edits array<struct<position: int, removed: string, added: string>>"
# Executors get these functions with the job, so they need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def kept_pieces(old: list[str], new: list[str]) -> list[tuple[int, int]]:
    """Places ``(in old, in new)`` of a longest common subsequence, in rising order.

    The table of subsequence lengths has a row for each new piece, held as the
    bits of one integer: a bit is 0 where the length grows with that old piece.
    Only every so many rows are stored; the way back through the table computes
    those between again, so memory grows with the square root of the rows.
    """
    places: dict[str, int] = {}
    for i, piece in enumerate(old):
        places[piece] = places.get(piece, 0) | 1 << i
    full = (1 << len(old)) - 1

    def rows(first: int, last: int, row: int) -> Iterator[int]:
        for piece in new[first:last]:
            met = row & places.get(piece, 0)
            row = (row + met | row - met) & full
            yield row

    step = math.isqrt(len(new)) + 1
    stored = [full]
    for first in range(0, len(new), step):
        *_, row = rows(first, first + step, stored[-1])
        stored.append(row)

    kept, i = [], len(old)
    for block in reversed(range(len(stored) - 1)):
        first = block * step
        table = [stored[block], *rows(first, first + step, stored[block])]
        j = len(table) - 1
        while i and j:
            if table[j] >> (i - 1) & 1:
                i -= 1
            elif not table[j - 1] >> (i - 1) & 1:
                j -= 1
            else:
                i, j = i - 1, j - 1
                kept.append((i, first + j))
    return kept[::-1]


def text_edits(old: str, new: str) -> tuple[int, int, list[tuple[int, str, str]]]:
    """Pieces removed and added, and the edits ``(position, removed, added)`` that turn ``old`` into ``new``.

    A piece is a word with the white space before it; white space at the end
    is one too. No other list of edits removes and adds fewer pieces.
    """
    a, b = _PIECES.findall(old), _PIECES.findall(new)
    head = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    most = min(len(a), len(b)) - head
    tail = next((k for k in range(most) if a[-1 - k] != b[-1 - k]), most)
    inner = kept_pieces(a[head : len(a) - tail], b[head : len(b) - tail])
    removed = added = 0
    edits, i, j, position = [], head, head, sum(map(len, a[:head]))
    for x, y in [*((head + x, head + y) for x, y in inner), (len(a) - tail, len(b) - tail)]:
        out = "".join(a[i:x])
        if x > i or y > j:
            edits.append((position, out, "".join(b[j:y])))
            removed, added = removed + x - i, added + y - j
        position += len(out) + (len(a[x]) if x < len(a) else 0)
        i, j = x + 1, y + 1
    return removed, added, edits


def version_changes(versions: DataFrame) -> DataFrame:
    """The edits between each version of an article and the one before, for title and body apart.

    A missing text counts as empty. Only texts that differ reach Python.
    """

    @F.pandas_udf(_EDITS)
    def compared(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for old, new in batches:
            found = []
            for removed, added, edits in map(text_edits, old, new):
                found.append((removed, added, [{"position": p, "removed": r, "added": a} for p, r, a in edits]))
            yield pd.DataFrame(found, columns=["pieces_removed", "pieces_added", "edits"])

    before = Window.partitionBy(*KEY).orderBy("version")
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    fields = [F.struct(F.lit(c).alias("field"), F.lag(text(c)).over(before).alias("old"), text(c).alias("new")) for c in ("title", "body")]
    pairs = versions.select(*KEY, "version", F.array(*fields).alias("fields")).where("version > 1")
    changed = pairs.select(*KEY, "version", F.inline("fields")).where("old != new")
    return changed.withColumn("found", compared("old", "new")).select(*KEY, "version", "field", "found.*")


def article_text_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each correction of a stored article took out of its title and body, and what it put in."""
    return version_changes(article_versions(tables.article_store(spark, tables_dir)))
