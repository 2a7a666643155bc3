"""Compare a Spark DataFrame with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

PROJECT_TABLES = (
    "forum_posts",
    "headline_days",
    "price_quotes",
    "index_quotes",
    "tweets",
    "sentiment_words",
    "topic_keywords",
)


def duck(folder: str, tables=PROJECT_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        rounded = round(value, places)
        return 0.0 if rounded == 0 else rounded
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    if hasattr(value, "toArray"):
        return tuple(_norm(float(v), places) for v in value.toArray())
    return value


def rows_of_spark(df, columns, places=6) -> Counter:
    return Counter(
        tuple(_norm(row[c], places) for c in columns) for row in df.select(*columns).collect()
    )


def rows_of_duck(con, sql, columns, places=6) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    out = Counter()
    for row in rel.fetchall():
        record = dict(zip(names, row))
        out[tuple(_norm(record[c], places) for c in columns)] += 1
    return out


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_spark = list((spark_rows - duck_rows).elements())[:limit]
    only_duck = list((duck_rows - spark_rows).elements())[:limit]
    return f"only in Spark: {only_spark}\nonly in SQL: {only_duck}"


def assert_same(df, con, sql, places=6):
    columns = df.columns
    s = rows_of_spark(df, columns, places)
    d = rows_of_duck(con, sql, columns, places)
    assert s == d, f"{sum(s.values())} Spark rows vs {sum(d.values())} SQL rows\n" + diff(s, d)
