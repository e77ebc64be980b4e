"""Compare a Spark DataFrame with rows from DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def table_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` with every Parquet table under ``root`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return ("f", float(v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("n", "")
    return (type(v).__name__, v)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=repr)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:3]
    only_b = [r for r in b if r not in sa][:3]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
