"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return "∅"
    if isinstance(v, float):
        if math.isnan(v):
            return "∅"
        return f"{v:.9g}"
    if isinstance(v, (list, tuple, np.ndarray)):
        return repr([_norm(x) for x in list(v)])
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.isoformat()
    if hasattr(v, "isoformat"):
        if getattr(v, "tzinfo", None) is not None:
            v = v.replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, bool):
        return str(v)
    return str(v)


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out)


def duck_rows(con, sql: str) -> pd.DataFrame:
    """Run DuckDB SQL, keeping DATE values as dates."""
    return con.sql(sql).to_arrow_table().to_pandas(date_as_object=True)


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    a, b = rows(got), rows(duck_df)
    missing = sorted(set(b) - set(a))[:5]
    extra = sorted(set(a) - set(b))[:5]
    assert len(a) == len(b) and a == b, f"rows {len(a)} vs {len(b)}; missing {missing}; extra {extra}"
