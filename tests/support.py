"""Helpers shared by the tests: a session, DuckDB views and row comparison."""

from __future__ import annotations

import datetime
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["viagem", "localizacao", "barco", "empresabarco", "condutor", "taxas", "contentores",
          "feed", "viagens_extra"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", Decimal(v).normalize() if v != 0 else Decimal(0))
    if isinstance(v, float):
        return ("n", None if math.isnan(v) else round(v, 9))
    if isinstance(v, int):
        return ("n", Decimal(v))
    if isinstance(v, datetime.datetime):
        return ("d", v.date() if v.time() == datetime.time() else v)
    if isinstance(v, datetime.date):
        return ("d", v)
    return ("s", v)


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalise(rows) -> list[tuple]:
    out = []
    for r in rows:
        vals = []
        for v in r:
            n = _norm(v)
            if isinstance(n, tuple) and n[0] == "n" and isinstance(n[1], Decimal):
                vals.append(("n", float(n[1])))
            else:
                vals.append(n)
        out.append(tuple(vals))
    return sorted(out, key=_sort_key)


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    """Empty when both row multisets are equal, else a short description of the difference."""
    a, b = normalise(spark_rows), normalise(sql_rows)
    if a == b:
        return ""
    sa, sb = {}, {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sb[r] = sb.get(r, 0) + 1
    only_a = [r for r in sa if sa[r] != sb.get(r, 0)][:limit]
    only_b = [r for r in sb if sb[r] != sa.get(r, 0)][:limit]
    return f"rows {len(a)} vs {len(b)}; spark-only {only_a}; sql-only {only_b}"
