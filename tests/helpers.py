"""Small builders shared by the tests."""

import collections
import contextlib
import datetime as dt
import io

import duckdb

from tests.conftest import BASE, at


def iso(seconds: float) -> str:
    """ISO local text of ``seconds`` after the test base time."""
    return (BASE + dt.timedelta(seconds=seconds)).isoformat(timespec="microseconds")


def _none_first(row):
    return tuple((0, 0) if v is None else (1, v) for v in row)


def rows(df, *cols):
    """The rows' ``cols`` as sorted tuples (nulls sort first)."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_none_first)


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def duck_rows(table_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("ticks", "device_signals", "log_messages", "hub_events"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_dir}/{t}.parquet')")
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_multiset(a, b) -> bool:
    return collections.Counter(a) == collections.Counter(b)


__all__ = ["at", "iso", "rows", "plan_text", "duck_rows", "spark_rows", "same_multiset"]
