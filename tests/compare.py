"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb

from cardledger.plans.inputs import TABLES


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def multiset_diff(spark_df, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5):
    """(spark_only, duck_only, n_spark, n_duck) as lists of example rows."""
    cols = spark_df.columns
    got = collections.Counter(tuple(_norm(r[c]) for c in cols) for r in spark_df.collect())
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    missing = set(cols) - set(names)
    assert not missing, f"reference lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    exp = collections.Counter(tuple(_norm(row[i]) for i in idx) for row in cur.fetchall())
    a = list((got - exp).elements())[:limit]
    b = list((exp - got).elements())[:limit]
    return a, b, sum(got.values()), sum(exp.values())
