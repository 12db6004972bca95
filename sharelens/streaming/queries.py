"""Streaming queries: current shares, link statistics, ingest and refresh.

Every query runs ``foreachBatch`` sinks keyed by the micro-batch id, so a
batch replayed after a failure or restart rewrites the same folders with the
same rows. Progress and aggregation state live in the checkpoint folder the
caller names, which must be on shared storage.

Current shares are a streaming aggregate without a watermark: a late share is
never dropped, however old, and never displaces a newer one, because the
aggregate keeps the greatest ``(shared_at, request_id, pos)`` per pair. The
state grows with the number of distinct pairs; use the RocksDB state store
for large logs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sharelens.operators.shares import current_shares
from sharelens.sources.store import ShareStore
from sharelens.streaming.changelog import ChangeLog
from sharelens.streaming.link_differences import CHANGED, LinkDifferences, changed_shares
from sharelens.schemas import SHARES


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str,
           available_now: bool, name: str | None) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def share_changes(spark, root: str) -> ChangeLog:
    return ChangeLog(spark, f"{root}/current_shares", SHARES, ["user_id", "url"])


def link_differences(spark, root: str) -> LinkDifferences:
    return LinkDifferences(spark, f"{root}/link_stats")


def stream_shares(log_stream: DataFrame, root: str, checkpoint: str, available_now: bool = False,
                  name: str | None = None) -> StreamingQuery:
    """Keep the current share of every ``(user_id, url)`` under ``root``.

    Read the result with ``share_changes(spark, root).current()``.
    """
    changes = share_changes(log_stream.sparkSession, root)
    return _start(current_shares(log_stream), changes.write, checkpoint, "update", available_now, name)


def stream_link_stats(log_stream: DataFrame, root: str, checkpoint: str, available_now: bool = False,
                      name: str | None = None) -> StreamingQuery:
    """Keep current shares and the link statistics of every URL under ``root``.

    Each batch adds the differences it makes to the URLs it touches, and reads
    no earlier batch. Read the results with ``share_changes(spark, root).current()``
    and ``link_differences(spark, root).current()``.
    """
    spark = log_stream.sparkSession
    shares_log = ChangeLog(spark, share_changes(spark, root).root, CHANGED, ["user_id", "url"])
    links = link_differences(spark, root)

    def sink(changed: DataFrame, batch_id: int) -> None:
        shares_log.write(changed, batch_id)
        links.write(shares_log.batch(batch_id), batch_id)

    return _start(changed_shares(log_stream), sink, checkpoint, "update", available_now, name)
