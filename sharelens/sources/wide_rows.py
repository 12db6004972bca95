"""Wide rows: the store's export format, one row per user with a list of cells.

A cell is ``(family, qualifier, value, ts)``. Family ``link`` holds one cell
per shared URL (qualifier the URL, value the title, ts the share time in ms);
family ``rec`` with qualifier ``results`` holds the user's result document.
A cell may appear in several versions; the newest (greatest ts, then greatest
value) is current.

Every row already holds all of one user's cells, so compaction and scans work
inside the row with array functions and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Cells are re-keyed as (family, qualifier, ts, value) and sorted; the last
# cell of each (family, qualifier) run is then its newest version (greatest ts,
# then greatest value), and the kept cells stay sorted by family and qualifier.
_SORTED_BY_VERSION = """
sort_array(transform(coalesce(cells, array()),
    c -> named_struct('family', c.family, 'qualifier', c.qualifier, 'ts', c.ts, 'value', c.value)))
"""
_NEWEST_OF_SORTED = """
transform(
    filter(sorted_cells, (c, i) -> i = size(sorted_cells) - 1
        OR NOT (try_element_at(sorted_cells, i + 2).family <=> c.family
                AND try_element_at(sorted_cells, i + 2).qualifier <=> c.qualifier)),
    c -> named_struct('family', c.family, 'qualifier', c.qualifier, 'value', c.value, 'ts', c.ts))
"""


def flatten_cells(wide_rows: DataFrame) -> DataFrame:
    """One row per stored cell, all families and versions kept."""
    return wide_rows.select("user_id", F.inline("cells"))


def compact_wide_rows(wide_rows: DataFrame) -> DataFrame:
    """Keep only the newest version of each cell; rows without cells stay, empty."""
    return (
        wide_rows.withColumn("sorted_cells", F.expr(_SORTED_BY_VERSION))
        .select("user_id", F.expr(_NEWEST_OF_SORTED).alias("cells"))
    )


def scan_shares(wide_rows: DataFrame) -> DataFrame:
    """Current shares from link cells: newest version of each, ``rec`` cells ignored."""
    return (
        compact_wide_rows(wide_rows)
        .select("user_id", F.inline(F.filter("cells", lambda c: c["family"] == "link")))
        .select(
            "user_id",
            F.col("qualifier").alias("url"),
            F.col("value").alias("title"),
            F.col("ts").alias("shared_at"),
        )
    )


def link_cell_versions(wide_rows: DataFrame) -> DataFrame:
    """Every version of every link cell as a share ``(user_id, url, title, shared_at)``."""
    return (
        flatten_cells(wide_rows)
        .where(F.col("family") == "link")
        .select(
            "user_id",
            F.col("qualifier").alias("url"),
            F.col("value").alias("title"),
            F.col("ts").alias("shared_at"),
        )
    )


def wide_row_results(wide_rows: DataFrame) -> DataFrame:
    """The stored result document of each row that has one (newest version)."""
    return (
        compact_wide_rows(wide_rows)
        .select(
            "user_id",
            F.filter("cells", lambda c: (c["family"] == "rec") & (c["qualifier"] == "results")).alias("rec"),
        )
        .where(F.size("rec") > 0)
        .select("user_id", F.col("rec")[0]["value"].alias("result_json"))
    )


def _link_cells(shares: DataFrame) -> DataFrame:
    return shares.select(
        "user_id",
        F.struct(
            F.lit("link").alias("family"),
            F.col("url").alias("qualifier"),
            F.col("title").alias("value"),
            F.col("shared_at").alias("ts"),
        ).alias("cell"),
    )


def _pack(cells: DataFrame) -> DataFrame:
    return cells.groupBy("user_id").agg(F.sort_array(F.collect_list("cell")).alias("cells"))


def pack_wide_rows(shares: DataFrame) -> DataFrame:
    """One wide row per user with a link cell per current share, sorted by URL.

    A wide row holds the whole of one user's shares by definition, so each
    user's cells are gathered in one place; rows are as large as the user's
    number of distinct links, not their number of writes.
    """
    return _pack(_link_cells(shares))


def pack_store_rows(shares: DataFrame, results: DataFrame) -> DataFrame:
    """Export the store: link cells per current share plus the stored result cell.

    ``results`` has ``user_id, result_json, written_at``; the result cell's ts
    is ``written_at`` in epoch milliseconds.
    """
    rec = results.select(
        "user_id",
        F.struct(
            F.lit("rec").alias("family"),
            F.lit("results").alias("qualifier"),
            F.col("result_json").alias("value"),
            F.unix_millis("written_at").alias("ts"),
        ).alias("cell"),
    )
    return _pack(_link_cells(shares).unionByName(rec))


# Reference SQL (DuckDB) over the input tables registered under their names.

FLATTENED_CELLS_SQL = """
SELECT user_id, c.family AS family, c.qualifier AS qualifier, c.value AS value, c.ts AS ts
FROM (SELECT user_id, unnest(cells) AS c FROM user_rows)
"""

_NEWEST_CELLS_SQL = f"""
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM ({FLATTENED_CELLS_SQL})
) WHERE rn = 1
"""

COMPACTED_WIDE_ROWS_SQL = f"""
SELECT r.user_id, coalesce(c.cells, []) AS cells
FROM user_rows r LEFT JOIN (
    SELECT user_id,
           list(struct_pack(family := family, qualifier := qualifier, value := value, ts := ts)
                ORDER BY family, qualifier) AS cells
    FROM ({_NEWEST_CELLS_SQL}) GROUP BY user_id
) c ON c.user_id = r.user_id
"""

SCANNED_SHARES_SQL = f"""
SELECT user_id, qualifier AS url, value AS title, ts AS shared_at
FROM ({_NEWEST_CELLS_SQL}) WHERE family = 'link'
"""

WIDE_ROW_RESULTS_SQL = f"""
SELECT user_id, value AS result_json
FROM ({_NEWEST_CELLS_SQL}) WHERE family = 'rec' AND qualifier = 'results'
"""


def _packed_sql(cells_sql: str) -> str:
    return f"""
SELECT user_id,
       list(struct_pack(family := family, qualifier := qualifier, value := value, ts := ts)
            ORDER BY family, qualifier) AS cells
FROM ({cells_sql}) GROUP BY user_id
"""


def _share_cells_sql(shares_sql: str) -> str:
    return f"""
SELECT user_id, 'link' AS family, url AS qualifier, title AS value, shared_at AS ts FROM ({shares_sql})
"""


def packed_wide_rows_sql(current_shares_sql: str) -> str:
    """Wide rows of the current shares given by ``current_shares_sql``."""
    return _packed_sql(_share_cells_sql(current_shares_sql))


def packed_store_rows_sql(current_shares_sql: str) -> str:
    """Wide rows of the current shares plus each stored result cell."""
    return _packed_sql(
        _share_cells_sql(current_shares_sql)
        + """
UNION ALL
SELECT user_id, 'rec', 'results', result_json, epoch_us(written_at) // 1000 FROM stored_results
"""
    )


BACKFILLED_SHARES_SQL = f"""
SELECT user_id, url, title, shared_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, url
                                 ORDER BY shared_at DESC, from_log DESC, request_id DESC NULLS LAST,
                                          pos DESC NULLS LAST, title DESC) AS rn
    FROM (
        SELECT user_id, url, title, shared_at, 1 AS from_log, request_id, pos FROM share_log
        UNION ALL
        SELECT user_id, qualifier, value, ts, 0, NULL, NULL FROM ({FLATTENED_CELLS_SQL}) WHERE family = 'link'
    )
) WHERE rn = 1
"""
