"""Queries compared with their reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import os

import duckdb
import pytest

from sensorlake.plans import queries as Q
from sensorlake.plans.reference_sql import ORACLE_SQL


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_reference_sql(spark, small, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{small}/*.parquet"):
        table = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    expected = collections.Counter(tuple(_norm(v) for v in r) for r in con.execute(ORACLE_SQL[name]).fetchall())
    got = collections.Counter(tuple(_norm(v) for v in r) for r in getattr(Q, name)(spark, small).collect())
    assert got == expected
