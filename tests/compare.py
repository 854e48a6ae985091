"""Order-free comparison of Spark results with the results of equivalent SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np


def canon(value, digits: int = 9):
    """A comparable, hashable form of one value."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, np.integer)):
        return int(value)
    if isinstance(value, (float, np.floating, Decimal)):
        x = float(value)
        return int(x) if x.is_integer() and abs(x) < 2**53 else float(f"{x:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v, digits)) for k, v in value.items()))
    return value


def canon_rows(rows, digits: int = 9) -> list:
    out = [tuple(canon(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def spark_rows(df) -> tuple[list[str], list]:
    return df.columns, canon_rows(df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], list]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, canon_rows(cur.fetchall())


def assert_same(df, con, sql: str) -> None:
    """The DataFrame and the SQL give the same columns and the same multiset of rows."""
    cols, rows = spark_rows(df)
    ref_cols, ref_rows = sql_rows(con, sql)
    assert cols == ref_cols
    assert len(rows) == len(ref_rows)
    if rows != ref_rows:
        got, want = set(rows), set(ref_rows)
        missing = [r for r in ref_rows if r not in got]
        extra = [r for r in rows if r not in want]
        raise AssertionError(f"{len(missing)} rows missing, e.g. {missing[:3]}; "
                             f"{len(extra)} extra, e.g. {extra[:3]}")
