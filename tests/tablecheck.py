"""Helpers for comparing query results with SQL run in DuckDB."""

import os
from decimal import Decimal

import duckdb


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


def duck(scale: str = "sf0.001"):
    """A DuckDB connection with every Parquet table of ``scale`` as a view."""
    con = duckdb.connect()
    folder = tables_dir(scale)
    for entry in sorted(os.listdir(folder)):
        if entry.endswith(".parquet"):
            name = entry[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{entry}')")
    return con


def normalise(value):
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value == value else str(value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of_spark(df):
    return sorted(
        (tuple(normalise(v) for v in row) for row in df.collect()),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )


def rows_of_duck(con, sql):
    return sorted(
        (tuple(normalise(v) for v in row) for row in con.execute(sql).fetchall()),
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
