"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["countries", "airlines", "airports", "aircraft_types", "flight_feed",
          "flight_messages", "snapshot_lines", "flight_lake", "flight_positions"]


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item") and not isinstance(v, (str,)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _rows(records):
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def same_rows(df, con, sql, columns=None):
    """Assert equal multisets of rows (floats to 6 decimals); returns the row count."""
    columns = columns or df.columns
    got = _rows([tuple(r) for r in df.select(*columns).collect()])
    want = _rows(con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in columns)} FROM ({sql}) q").fetchall())
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
    return len(got)
