"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["log_posts", "startup_logs", "event_logs", "order_info", "order_detail",
          "user_info", "db_changes"]


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def diff(spark_df, sql: str, data_dir: str, limit: int = 5) -> str | None:
    """None when the Spark result equals the SQL result as a multiset, else a message."""
    cols, expected = duck_rows(sql, data_dir)
    missing = [c for c in cols if c not in spark_df.columns]
    if missing:
        return f"columns missing from the Spark result: {missing}"
    got = normalized(spark_rows(spark_df, cols))
    exp = normalized(expected)
    if got == exp:
        return None
    gs, es = set(got), set(exp)
    return (f"rows: spark {len(got)}, sql {len(exp)}; only in spark {sorted(gs - es, key=_key)[:limit]}; "
            f"only in sql {sorted(es - gs, key=_key)[:limit]}")
