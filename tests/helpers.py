"""Comparison helpers: Spark results against DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

import rowsweep.plans as plans

TABLES = (
    "accounts", "account_addresses", "logins", "service_nodes", "account_options", "invoices",
    "payments", "payment_transactions", "catalog_items", "shops", "shop_items", "account_changes",
    "billing_side_rows", "provisioning_side_rows", "catalogue_side_rows", "user_side_rows",
)
SQL_DIR = Path(plans.__file__).parent / "sql"


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def same_rows(df, expected_cols, expected_rows) -> None:
    assert [c.lower() for c in df.columns] == [c.lower() for c in expected_cols], (df.columns, expected_cols)
    got = rows_of(df)
    want = Counter(tuple(norm(x) for x in r) for r in expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
