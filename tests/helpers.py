import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("meter_reads", "utilities", "utility_details", "meter_registers", "register_details", "accounts",
          "account_utilities", "billed_reads", "line_items", "time_shifts", "tariffs", "site_messages",
          "line_approvals", "jobs", "job_types", "job_errors")


def norm(v):
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(tables_dir, sql, views=None):
    """Rows of ``sql`` over the input tables plus ``views`` (name -> Arrow table)."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    for name, table in (views or {}).items():
        con.register(name, table)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, Counter(tuple(norm(x) for x in row) for row in rel.fetchall())


def assert_same(df, tables_dir, sql, views=None):
    names, expected = duck_rows(tables_dir, sql, views)
    got = spark_rows(df, names)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
