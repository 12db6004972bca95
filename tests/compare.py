"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

TABLES = (
    "share_log",
    "share_requests",
    "user_rows",
    "user_vectors",
    "link_vectors",
    "stored_results",
    "result_lookups",
)

JSON_COLUMNS = ("result_json",)


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float | np.floating):
        v = float(value)
        return "NaN" if math.isnan(v) else round(v, digits)
    if isinstance(value, np.integer):
        return int(value)
    if isinstance(value, datetime):
        return value.astimezone(UTC)  # collected rows hold local times without a zone
    if isinstance(value, dict):
        return tuple(_plain(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_plain(v, digits) for v in value)
    if isinstance(value, list | tuple | np.ndarray):
        return tuple(_plain(v, digits) for v in value)
    return value


def _canonical_json(text):
    if text is None:
        return None
    return json.dumps(json.loads(text), sort_keys=True, ensure_ascii=False)


def normalised_rows(columns: list[str], rows, digits: int) -> Counter:
    out = Counter()
    for row in rows:
        values = []
        for name, value in zip(columns, row):
            if name in JSON_COLUMNS:
                values.append(_canonical_json(value))
            else:
                values.append(_plain(value, digits))
        out[tuple(values)] += 1
    return out


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> list[str]:
    """Problems found; empty when the two results are equal as multisets of rows."""
    spark_rows = [tuple(r) for r in df.collect()]
    rel = con.sql(sql)
    duck_cols = rel.columns
    duck_rows = rel.fetchall()
    problems = []
    if [c.lower() for c in df.columns] != [c.lower() for c in duck_cols]:
        problems.append(f"columns differ: spark {df.columns} sql {duck_cols}")
        return problems
    left = normalised_rows(df.columns, spark_rows, digits)
    right = normalised_rows(duck_cols, duck_rows, digits)
    if left != right:
        only_spark = left - right
        only_sql = right - left
        problems.append(
            f"rows differ: spark {sum(left.values())} sql {sum(right.values())}; "
            f"only in spark {sum(only_spark.values())} e.g. {list(only_spark)[:3]}; "
            f"only in sql {sum(only_sql.values())} e.g. {list(only_sql)[:3]}"
        )
    return problems
