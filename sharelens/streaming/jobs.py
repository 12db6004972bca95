"""Packaged streaming jobs: each streams an input table of a folder to completion.

Every job takes ``(spark, tables_dir)``, reads the table as a file stream
(every file present is an arrival), runs until the input available at start
is processed, and returns the table it maintains. Requests go into the store
that ``sharelens.store.dir`` names, where a later run goes on from the last
one's checkpoint; other tables, and a store that the session does not name, live
in a new folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sharelens.config import RecommenderConfig
from sharelens.functions.results_json import render_results
from sharelens.jobs import RESULTS_FROM_REQUESTS_SQL, lasting_store
from sharelens.plans.recommend import recommend_all, recommend_with_factors
from sharelens.session import scratch_dir
from sharelens.sources.tables import read_table, stream_table
from sharelens.streaming import queries

DEFAULT = RecommenderConfig()


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep aggregation state in RocksDB unless the session chose a store itself.

    Current-share state grows with the number of distinct (user, URL) pairs, so
    it must not live on the executors' heaps.
    """
    current = spark.conf.get(_STATE_STORE, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_STORE, _ROCKSDB)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current share per user and URL, maintained from the share log read as a stream."""
    _use_rocksdb_state(spark)
    root = scratch_dir(spark, "stream-shares")
    _run(queries.stream_shares(stream_table(spark, tables_dir, "share_log"), root, f"{root}/_checkpoint", True))
    return queries.share_changes(spark, root).current()


def stream_link_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link statistics maintained from the share log read as a stream."""
    _use_rocksdb_state(spark)
    root = scratch_dir(spark, "stream-links")
    _run(queries.stream_link_stats(stream_table(spark, tables_dir, "share_log"), root, f"{root}/_checkpoint", True))
    return queries.link_differences(spark, root).current()


def stream_ingest_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share log built by ingesting share requests read as a stream."""
    store = lasting_store(spark)
    requests = stream_table(spark, tables_dir, "share_requests")
    _run(queries.stream_ingest(requests, store, f"{store.root}/_checkpoint/ingest", True))
    return store.share_log()


def refresh_on_new_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results table after streaming requests in and retraining after each batch with new shares."""
    store = lasting_store(spark)

    def recommend(share_log: DataFrame) -> DataFrame:
        recs, _ = recommend_all(share_log, DEFAULT)
        return render_results(recs.ranked)

    requests = stream_table(spark, tables_dir, "share_requests")
    _run(queries.stream_refresh(requests, store, f"{store.root}/_checkpoint/refresh", recommend, DEFAULT.stale,
                                True))
    return store.results()


def refresh_with_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results table after streaming requests in, with given factors standing in for training."""
    store = lasting_store(spark)
    user_vectors = read_table(spark, tables_dir, "user_vectors")
    link_vectors = read_table(spark, tables_dir, "link_vectors")

    def recommend(share_log: DataFrame) -> DataFrame:
        return render_results(recommend_with_factors(share_log, user_vectors, link_vectors, DEFAULT).ranked)

    requests = stream_table(spark, tables_dir, "share_requests")
    _run(queries.stream_refresh(requests, store, f"{store.root}/_checkpoint/refresh", recommend, DEFAULT.stale,
                                True))
    return store.results()


# Reference SQL (DuckDB) of ``refresh_with_factors`` when the request table
# arrives as one file, hence one micro-batch: the results of the whole job over
# the ingested log, on an empty start.
REFRESHED_RESULTS_ONE_ARRIVAL_SQL = RESULTS_FROM_REQUESTS_SQL
