"""Helpers shared by the tests: data folders, row comparison and the DuckDB oracle."""

import datetime as dt
import math
import os


def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; given by the environment."""
    return os.environ["TEST_DATA_DIR"]


def table_folder(name: str) -> str:
    return os.path.join(data_dir(), name)


def norm(v):
    """Comparable form of one value: NaN as a token, floats rounded, instants naive UTC."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df_or_rows, columns=None):
    """Sorted list of normalised tuples from a DataFrame or a list of tuples."""
    if hasattr(df_or_rows, "collect"):
        df = df_or_rows.select(*columns) if columns else df_or_rows
        data = [tuple(r) for r in df.collect()]
    else:
        data = [tuple(r) for r in df_or_rows]
    out = [tuple(norm(v) for v in r) for r in data]
    return sorted(out, key=repr)


def assert_same_rows(got, expected, columns=None):
    g, e = rows_of(got, columns), rows_of(expected)
    assert len(g) == len(e), f"row counts differ: {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"


def duck(sql: str, folder: str):
    """Run DuckDB SQL with the folder's tables registered as views under their names."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("tick_messages", "stock_ticks", "stock_ohlcv_1m"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()
