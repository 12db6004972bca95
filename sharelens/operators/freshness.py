"""How much activity a stored result has missed since it was written.

``count_later`` answers many "how many events of key k happened after time
t?" questions at once. Joining each question to the events of its key would
pair every question of a hot key (the hot link sits in most results) with
every event of that key. Instead questions and events are sorted together by
(key, time descending) with a range shuffle, which splits a hot key across
tasks by time; each task counts, per key, the events it has passed, and the
counts of earlier tasks are added from a table of one row per task and key.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, NumericType, StructField, StructType

from sharelens.functions.results_json import RESULT_SCHEMA

QUESTION, EVENT = 0, 1  # at equal times questions sort first: only later events count


def _running_counts(payload: list[str]):
    """Per sorted partition: events passed before each question, and per-key totals."""

    def run(batches):
        pid = TaskContext.get().partitionId()
        key, carried = None, 0  # key still open at the end of the last batch, its events so far
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            keys = pdf["key"].to_numpy(dtype=object)
            ev = (pdf["kind"].to_numpy() == EVENT).astype(np.int64)
            starts = np.empty(n, dtype=bool)
            starts[0] = keys[0] != key
            starts[1:] = keys[1:] != keys[:-1]
            before = np.cumsum(ev) - ev
            first = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
            local = before - before[first]
            if not starts[0]:
                local[: (np.argmax(starts) if starts.any() else n)] += carried
            ask = pdf["kind"].to_numpy() == QUESTION
            if ask.any():
                out = pdf.loc[ask, ["key", *payload]].copy()
                out["pid"] = pid
                out["earlier"] = local[ask]
                out["total"] = pd.array([None] * int(ask.sum()), dtype="Int64")
                yield out
            # a key closes where the next one starts; its total is events before that point
            ends = np.flatnonzero(starts[1:])
            closed = [(keys[i], int(local[i] + ev[i])) for i in ends]
            if starts[0] and key is not None:
                closed.insert(0, (key, carried))
            if closed:
                yield _totals(closed, pid, payload)
            key, carried = keys[-1], int(local[-1] + ev[-1])
        if key is not None:
            yield _totals([(key, carried)], pid, payload)

    return run


def _totals(closed, pid: int, payload: list[str]) -> pd.DataFrame:
    out = pd.DataFrame({"key": [k for k, _ in closed]})
    for name in payload:
        out[name] = None
    out["pid"] = pid
    out["earlier"] = pd.array([None] * len(closed), dtype="Int64")
    out["total"] = pd.array([c for _, c in closed], dtype="Int64")
    return out


def count_later(events: DataFrame, questions: DataFrame, payload: list[str]) -> DataFrame:
    """For each question, the number of events of its key strictly after its time.

    ``events`` has columns ``key`` and ``at``; ``questions`` has ``key``,
    ``at`` and the ``payload`` columns, which come back unchanged with a
    ``later`` count; integral payload columns must not be null. Rows with a
    null key or time are left out.
    """
    q_schema = questions.select(*payload).schema

    def filler(field: StructField):
        # Event rows never come back, but a null in an integral column would turn
        # the whole pandas column into floats and round large values (hashes).
        value = 0 if isinstance(field.dataType, NumericType) else None
        return F.lit(value).cast(field.dataType).alias(field.name)

    ev = events.where(F.col("key").isNotNull() & F.col("at").isNotNull()).select(
        "key", "at", F.lit(EVENT).alias("kind"), *[filler(f) for f in q_schema]
    )
    qs = questions.where(F.col("key").isNotNull() & F.col("at").isNotNull()).select(
        "key", "at", F.lit(QUESTION).alias("kind"), *payload
    )
    order = [F.col("key"), F.col("at").desc(), F.col("kind")]
    ordered = ev.unionByName(qs).repartitionByRange(*order).sortWithinPartitions(*order)
    schema = StructType(
        [
            StructField("key", questions.schema["key"].dataType),
            *[StructField(f.name, f.dataType) for f in q_schema.fields],  # null on per-key rows
            StructField("pid", IntegerType()),
            StructField("earlier", LongType()),
            StructField("total", LongType()),
        ]
    )
    # Read twice (answers and per-task totals): written once to the checkpoint folder.
    scanned = ordered.mapInPandas(_running_counts(payload), schema).checkpoint(eager=True)
    # One row per task and key: a hot key has at most one row per task.
    before_task = Window.partitionBy("key").orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = scanned.where(F.col("total").isNotNull()).select(
        "key", "pid", F.coalesce(F.sum("total").over(before_task), F.lit(0)).alias("offset")
    )
    answers = scanned.where(F.col("earlier").isNotNull())
    return answers.join(offsets, ["pid", "key"], "left").select(
        *payload, (F.col("earlier") + F.coalesce("offset", F.lit(0))).alias("later")
    )


def result_freshness(stored: DataFrame, share_log: DataFrame) -> DataFrame:
    """Per distinct stored result: shares of its user and of its links since it was written.

    ``user_shares_since`` counts share-log rows of the user with ``shared_at``
    after ``written_at``; ``link_shares_since`` adds up, over the links the
    document lists, the share-log rows of that URL after ``written_at``. A
    result that has missed many shares is a candidate for an early refresh.
    Counts are null where the user or the write time is unknown; ``links`` is
    null for a document that does not parse.
    """
    docs = stored.dropDuplicates(["user_id", "written_at", "result_json"]).select(
        "user_id",
        "written_at",
        F.unix_micros("written_at").alias("written_us"),
        F.xxhash64("result_json").alias("doc"),
        F.unix_millis("written_at").alias("at"),
        F.from_json("result_json", RESULT_SCHEMA)["reclinks"].alias("reclinks"),
    )
    docs = docs.checkpoint(eager=True)
    ident = ["user_id", "written_us", "doc"]  # plain columns identify a document through pandas

    user_later = count_later(
        share_log.select(F.col("user_id").alias("key"), F.col("shared_at").alias("at")),
        docs.select(F.col("user_id").alias("key"), "at", *ident),
        ident,
    ).withColumnRenamed("later", "user_shares_since")

    listed = docs.select(*ident, "at", F.explode("reclinks").alias("link")).select(
        *ident, "at", F.col("link.url").alias("key")
    )
    link_later = (
        count_later(share_log.select(F.col("url").alias("key"), F.col("shared_at").alias("at")), listed, ident)
        .groupBy(*ident)
        .agg(F.sum("later").alias("link_shares_since"))
    )

    d, u, k = docs.alias("d"), user_later.alias("u"), link_later.alias("k")

    def same(other: str) -> list:
        # null-safe: a document of an unknown user still has its links counted
        return [F.col(f"d.{c}").eqNullSafe(F.col(f"{other}.{c}")) for c in ident]

    known = F.col("d.written_at").isNotNull()
    return (
        d.join(u, same("u"), "left")
        .join(k, same("k"), "left")
        .select(
            F.col("d.user_id").alias("user_id"),
            F.col("d.written_at").alias("written_at"),
            F.when(F.col("d.reclinks").isNotNull(), F.size("d.reclinks")).alias("links"),
            F.when(known & F.col("d.user_id").isNotNull(), F.coalesce("u.user_shares_since", F.lit(0)))
            .cast("long")
            .alias("user_shares_since"),
            F.when(known, F.coalesce("k.link_shares_since", F.lit(0))).cast("long").alias("link_shares_since"),
        )
    )


# Reference SQL (DuckDB) over the input tables registered under their names.

RESULT_FRESHNESS_SQL = """
WITH docs AS (
    SELECT DISTINCT user_id, written_at, result_json,
           from_json(result_json, '{"reclinks": [{"url": "VARCHAR", "title": "VARCHAR"}]}').reclinks AS reclinks
    FROM stored_results
)
SELECT d.user_id, d.written_at::TIMESTAMP AS written_at, len(d.reclinks)::INTEGER AS links,
       CASE WHEN d.written_at IS NULL OR d.user_id IS NULL THEN NULL ELSE
           (SELECT count(*) FROM share_log s
            WHERE s.user_id = d.user_id AND s.shared_at > epoch_ms(d.written_at)) END AS user_shares_since,
       CASE WHEN d.written_at IS NULL THEN NULL ELSE
           coalesce((SELECT count(*) FROM (SELECT unnest(d.reclinks).url AS url) l
                     JOIN share_log s ON s.url = l.url
                     WHERE s.shared_at > epoch_ms(d.written_at)), 0) END AS link_shares_since
FROM docs d
"""
