"""Shared fixtures: one local Spark session, the test-data folder, DuckDB checks."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time
from pathlib import Path

import pytest

from funnelcake.session import build_session

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["web_events", "crm_contacts", "device_emails", "deal_touches", "gifts", "basket_lines", "venues", "venue_reviews",
          "mail_clicks", "word_lists", "lead_pages", "device_sessions", "funnel_users"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="funnelcake-test-")
    session = build_session(master="local[*]", app_name="funnelcake-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                                        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return str(data_dir / "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="funnelcake-run-")


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, tuple)
                 else (False, "tuple", str(x)) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def duckdb_rows(root: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_matches_sql(df, root: str, sql: str, rel_tol: float = 1e-6):
    """Compare a Spark result with DuckDB SQL over the same tables, order-free."""
    cols, expected = duckdb_rows(root, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = normalise([tuple(r) for r in df.collect()])
    exp = normalise(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6), (g, e)
            else:
                assert a == b, (g, e)


@pytest.fixture(scope="session")
def matches_sql():
    return assert_matches_sql
