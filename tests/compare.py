"""Comparison of Spark results with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import re
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

SOURCE_TABLES = ["country", "city", "category", "address", "store", "staff", "renter", "film",
                 "film_category", "inventory", "rental", "payment"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    if isinstance(value, Decimal):
        return value.quantize(Decimal("0.01"))
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(v) for v in row) for row in rel.fetchall()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    if not only_spark and not only_duck:
        return ""
    return (f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows\n"
            f"  only in spark: {only_spark}\n  only in duckdb: {only_duck}")


#: DuckDB's types as Spark names them.
SPARK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DATE": "date", "BOOLEAN": "boolean",
               "DOUBLE": "double", "TIMESTAMP": "timestamp_ntz", "TIMESTAMP WITH TIME ZONE": "timestamp"}


def types_of_duck(con, sql: str) -> list[tuple[str, str]]:
    return [(row[0], SPARK_TYPES.get(row[1], row[1].lower())) for row in con.execute("DESCRIBE " + sql).fetchall()]


def stated_order(sql: str) -> list[tuple[str, bool]]:
    """The columns of a query's last ORDER BY, each with whether it descends."""
    found = re.search(r"\nORDER BY ([^()]*)\s*\Z", sql)
    items = [x.split() for x in found[1].split(",")] if found else []
    return [(x[0].rsplit(".", 1)[-1], x[-1].upper() == "DESC") for x in items]


def out_of_order(columns: list[str], rows: list[tuple], order: list[tuple[str, bool]]) -> str:
    """The first two rows that break an order; rows that tie in it may come either way."""
    keys = [(int(name) - 1 if name.isdigit() else columns.index(name), descends) for name, descends in order]

    def before(a: tuple, b: tuple) -> bool:
        for at, descends in keys:
            x, y = ((v is not None, v) for v in (a[at], b[at]))
            if x != y:
                return (x > y) if descends else (x < y)
        return True

    return next((f"{a} before {b}" for a, b in zip(rows, rows[1:]) if not before(a, b)), "")
