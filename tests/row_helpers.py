"""Test data folders and row comparison."""

import os
from decimal import Decimal

import duckdb

from tillsight.sources.tables import TABLE_ORDER

TABLES = TABLE_ORDER + ["feed_lines", "store_price_changes"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits) if digits < 10 else v
    return v


def rows_of_spark(df, digits=9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, digits=9):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(spark_df, con, sql, digits=9, rel=1e-9):
    """Multiset equality with a relative tolerance on floating values."""
    got = [tuple(r) for r in spark_df.collect()]
    want = con.execute(sql).fetchall()
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cols = spark_df.columns

    def key(r):
        return tuple(
            (0, "") if x is None else (1, round(float(x), 6)) if isinstance(x, (float, Decimal)) else (1, repr(x))
            for x in r
        )

    got.sort(key=key)
    want.sort(key=key)
    for g, w in zip(got, want):
        for c, a, b in zip(cols, g, w):
            if a is None or b is None:
                assert a is None and b is None, f"{c}: {a!r} != {b!r} in {g} vs {w}"
            elif isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
                fa, fb = float(a), float(b)
                assert abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb)), f"{c}: {a!r} != {b!r}"
            else:
                assert a == b, f"{c}: {a!r} != {b!r} in {g} vs {w}"
