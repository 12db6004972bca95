"""Packaged jobs: each reads the input tables of a folder and returns its result.

Every job takes ``(spark, tables_dir)``, reads the Parquet tables it needs from
``tables_dir`` with their fixed schemas, and returns a DataFrame. Jobs that
publish tables write them into the share store that ``sharelens.store.dir`` names,
or into a new one under the session's shared checkpoint folder, and return what
the store then holds. Jobs that first load a store from given tables always use a
new one, so they never replace what is published.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import replace
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.config import RecommenderConfig
from sharelens.functions.results_json import parse_results as parse_result_docs
from sharelens.functions.results_json import render_results as render_docs
from sharelens.functions import results_json
from sharelens.operators import candidate_bits, drift, explain, freshness, ids, log_audit, popular, ranking, results, scoring, shares, similar, sketches
from sharelens.operators.model import factor_table, train_factors
from sharelens.operators.ranking import scale_signals as scale
from sharelens.plans import evaluation
from sharelens.plans.recommend import materialize, recommend_with_factors as recommend_given
from sharelens.plans.recommend import recommend_all as recommend_trained
from sharelens.plans.recommend import recommend_new_links as rank_new_links
from sharelens.plans.recommend import recommend_new_users as recommend_new
from sharelens.schemas import LINK_NUMBERS
from sharelens.session import scratch_dir, store_root
from sharelens.sources import requests as ingest
from sharelens.sources import wide_rows
from sharelens.sources.deliveries import take_in
from sharelens.sources.store import ShareStore, StoreReset
from sharelens.sources.tables import read_table

DEFAULT = RecommenderConfig()


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "share_log")


def _shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.current_shares(_log(spark, tables_dir))


def _vectors(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "user_vectors"), read_table(spark, tables_dir, "link_vectors")


def _given(spark: SparkSession, tables_dir: str, config: RecommenderConfig = DEFAULT, only_users=None):
    users_v, links_v = _vectors(spark, tables_dir)
    return recommend_given(_log(spark, tables_dir), users_v, links_v, config, only_users)


def lasting_store(spark: SparkSession) -> ShareStore:
    """The store that jobs publish to, run after run; a new one when the session names none."""
    return ShareStore(spark, store_root(spark))


def _load(store: ShareStore, tables_dir: str) -> ShareStore:
    """Fill a new store with the given share log and stored results."""
    store.append_log(_log(store.spark, tables_dir), batch_id=0, source="given share log")
    store.write_results(_stored(store.spark, tables_dir))
    return store


def loaded_store(spark: SparkSession, tables_dir: str) -> ShareStore:
    """A new store that holds the given share log and stored results."""
    return _load(ShareStore(spark, scratch_dir(spark, "store")), tables_dir)


def _take_in_requests(store: ShareStore, tables_dir: str) -> str:
    return take_in(store, read_table(store.spark, tables_dir, "share_requests"))


def _documents(log: DataFrame, tables_dir: str, only_users: DataFrame | None = None) -> DataFrame:
    """Result documents from ``log`` with the given factors."""
    return render_docs(recommend_given(log, *_vectors(log.sparkSession, tables_dir), only_users=only_users).ranked)


def _publish(store: ShareStore, new_docs: DataFrame, stale: str = DEFAULT.stale) -> DataFrame:
    """Publish a run's documents, and return what the store then serves."""
    with store.run() as run:
        store.publish(new_docs, run, complete=stale == "drop")
    return store.results()


def _publish_from_log(store: ShareStore, tables_dir: str) -> DataFrame:
    """Recommend from the store's whole log with the given factors and publish."""
    with store.run() as run:
        store.publish(_documents(store.share_log(), tables_dir), run)
    return store.results()


# -- wide rows ------------------------------------------------------------------------


def flatten_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per cell of the exported wide rows."""
    return wide_rows.flatten_cells(read_table(spark, tables_dir, "user_rows"))


def compact_wide_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide rows keeping only the newest version of each cell."""
    return wide_rows.compact_wide_rows(read_table(spark, tables_dir, "user_rows"))


def scan_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current shares read from the link cells of the wide rows."""
    return wide_rows.scan_shares(read_table(spark, tables_dir, "user_rows"))


def wide_row_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored result document of each wide row."""
    return wide_rows.wide_row_results(read_table(spark, tables_dir, "user_rows"))


def pack_wide_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current shares exported as one wide row per user."""
    return wide_rows.pack_wide_rows(_shares(spark, tables_dir))


def pack_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole store exported as wide rows: link cells plus the result cell."""
    return wide_rows.pack_store_rows(_shares(spark, tables_dir), read_table(spark, tables_dir, "stored_results"))


def backfill_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current shares merged from the share log and exported wide rows, written to the store."""
    merged = shares.backfill_shares(
        _log(spark, tables_dir), wide_rows.link_cell_versions(read_table(spark, tables_dir, "user_rows"))
    )
    store = lasting_store(spark)
    store.write_shares(merged)
    return store.shares()


# -- ingest ---------------------------------------------------------------------------


def ingest_share_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share-log rows of the valid requests, appended to the store's log; rejects quarantined."""
    store = lasting_store(spark)
    _take_in_requests(store, tables_dir)
    return store.share_log()


def rejected_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected request with its first failing reason and unchanged body."""
    return ingest.ingest_requests(read_table(spark, tables_dir, "share_requests")).rejected


def rejected_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rejected requests per reason."""
    return ingest.rejected_reason_counts(rejected_requests(spark, tables_dir))


# -- shares and links -----------------------------------------------------------------


def upsert_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current share per user and URL, written to the store as a complete snapshot."""
    store = lasting_store(spark)
    store.write_shares(_shares(spark, tables_dir))
    return store.shares()


def link_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical title, freshness and popularity of every URL."""
    return shares.link_stats(_shares(spark, tables_dir))


def distinct_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.distinct_titles(_shares(spark, tables_dir))


def enrich_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current share with its link's statistics.

    They are materialised first: Spark only splits a very popular link over
    tasks in a join whose sides are not grouped by the join's key right before it.
    """
    cur = materialize(_shares(spark, tables_dir))
    return shares.enrich_shares(cur, materialize(shares.link_stats(cur)))


def distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = _shares(spark, tables_dir)
    return shares.distinct_links(cur, shares.link_stats(cur))


def distinct_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.distinct_urls(_log(spark, tables_dir))


def distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.distinct_users(_log(spark, tables_dir))


def implicit_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.implicit_ratings(_log(spark, tables_dir).select("user_id", "url"))


def seen_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.seen_pairs(_log(spark, tables_dir))


def conflicting_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.conflicting_titles(_shares(spark, tables_dir))


def user_share_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.user_share_counts(_shares(spark, tables_dir))


def top_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shares.top_links(shares.link_stats(_shares(spark, tables_dir)))


# -- log audits and sketches ----------------------------------------------------------


def duplicate_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_audit.duplicate_log_rows(_log(spark, tables_dir))


def late_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_audit.late_log_rows(_log(spark, tables_dir))


def reshared_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log_audit.reshared_pairs(_log(spark, tables_dir))


def approx_shared_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_shared_times(_log(spark, tables_dir))


def approx_distinct_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_totals(_log(spark, tables_dir))


# -- pairs and scores -----------------------------------------------------------------


def all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known user paired with every known URL: |users| x |URLs| rows."""
    log = _log(spark, tables_dir)
    return scoring.block_pairs(shares.distinct_users(log), shares.distinct_urls(log))


def unseen_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of a known user and a known URL that the user has not shared."""
    log = _log(spark, tables_dir)
    return scoring.block_pairs(shares.distinct_users(log), shares.distinct_urls(log), shares.seen_pairs(log))


def _scores(spark: SparkSession, tables_dir: str, min_rating: float | None) -> DataFrame:
    log = _log(spark, tables_dir)
    users_v, links_v = _vectors(spark, tables_dir)
    users = scoring.vectored_users(shares.distinct_users(log), users_v)
    links = scoring.vectored_links(shares.distinct_urls(log), links_v)
    return scoring.block_scores(users, links, shares.seen_pairs(log), DEFAULT, min_rating)


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dot-product rating of every unseen pair whose user and URL both have factors."""
    return _scores(spark, tables_dir, None)


def filter_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored unseen pairs with a rating of at least 0."""
    return _scores(spark, tables_dir, 0.0)


def predict_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train ALS on the current shares, then rate every unseen pair, keeping ratings >= 0."""
    cur = materialize(_shares(spark, tables_dir))
    factors = train_factors(shares.implicit_ratings(cur), DEFAULT)
    schema = "user_id string, url string, rating double"
    if factors is None:
        return spark.createDataFrame([], schema)
    users = materialize(factors.users)
    links = materialize(factors.links)
    return scoring.block_scores(users, links, shares.seen_pairs(cur), DEFAULT, 0.0)


# -- ids and model --------------------------------------------------------------------


def compact_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's unseen links as bitmaps; the store's table ``link_numbers`` tells which bit is which link."""
    seen = materialize(shares.seen_pairs(_log(spark, tables_dir)).distinct())
    store = lasting_store(spark)
    store.write_snapshot("link_numbers", ids.dense_ids(seen, "url", "iid"))
    return candidate_bits.compact_candidates(seen, store.read_snapshot("link_numbers", LINK_NUMBERS))


def encode_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense ids of users and URLs in code-point order, as one dictionary table."""
    users, urls = ids.encode_ids(_log(spark, tables_dir).select("user_id", "url"))
    return ids.id_dictionaries(users, urls)


def train_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ALS factors of every user and URL, trained on the current shares."""
    cur = materialize(_shares(spark, tables_dir))
    return factor_table(train_factors(shares.implicit_ratings(cur), DEFAULT), spark)


def model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, how far ratings of their shared links moved from the given factors to a retrained model."""
    cur = materialize(_shares(spark, tables_dir))
    ratings = shares.implicit_ratings(cur)
    new = train_factors(ratings, DEFAULT)
    users_v, links_v = _vectors(spark, tables_dir)
    if new is None:
        new_users = spark.createDataFrame([], "user_id string, features array<float>")
        new_links = spark.createDataFrame([], "url string, features array<float>")
    else:
        new_users, new_links = new.users, new.links
    return drift.score_drift(ratings, users_v, links_v, new_users, new_links)


def recommend_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, score, cut, rerank and publish; returns the ranked rows."""
    recs, _ = recommend_trained(_log(spark, tables_dir), DEFAULT)
    ranked = materialize(recs.ranked)
    _publish(lasting_store(spark), render_docs(ranked))
    return ranked


def evaluate_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.evaluate_holdout(_log(spark, tables_dir), DEFAULT)


def compare_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ranking rule puts links that users went on to share nearest the top."""
    return evaluation.compare_rankings(_log(spark, tables_dir), DEFAULT)


def select_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.select_in_rounds(_log(spark, tables_dir), config=DEFAULT)


def recommend_with_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick the settings that best predict hidden shares, retrain with them on all shares, and publish.

    Every setting tried and its hit rate are kept in the store's table ``model_trials``.
    """
    log, store = _log(spark, tables_dir), lasting_store(spark)
    trials = materialize(evaluation.select_model(log, config=DEFAULT))
    store.write_snapshot("model_trials", trials)
    recs, _ = recommend_trained(log, evaluation.best_settings(trials, DEFAULT))
    ranked = materialize(recs.ranked)
    _publish(store, render_docs(ranked))
    return ranked


# -- scoring and ranking with given factors -------------------------------------------


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _given(spark, tables_dir).top.select("user_id", "url", "rating", "rank")


def enrich_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _given(spark, tables_dir).top.select(
        "user_id", "url", "title", "latest_shared", "shared_times", "rating"
    )


def scale_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scale(_given(spark, tables_dir).top, DEFAULT).select(
        "user_id", "url", "rating_scaled", "freshness_scaled", "popularity_scaled"
    )


def rerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _given(spark, tables_dir).ranked


def rerank_continuous(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _given(spark, tables_dir, replace(DEFAULT, scaling="continuous")).ranked


def rerank_by_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _given(spark, tables_dir, replace(DEFAULT, interest="index")).ranked


def candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    users_v, links_v = _vectors(spark, tables_dir)
    return scoring.candidate_counts(_log(spark, tables_dir), users_v, links_v)


def factor_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    users_v, links_v = _vectors(spark, tables_dir)
    return scoring.factor_coverage(_log(spark, tables_dir), users_v, links_v)


def recommend_new_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked links for users who came after the last training, without retraining."""
    return recommend_new(_log(spark, tables_dir), *_vectors(spark, tables_dir)).ranked


def recommend_new_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that came after the last training, new requests' included, for the users most likely to care."""
    arrived = ingest.ingest_requests(read_table(spark, tables_dir, "share_requests")).rows
    log = _log(spark, tables_dir).unionByName(arrived)
    return rank_new_links(log, *_vectors(spark, tables_dir)).ranked


def similar_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 links most like each link, to show beside it."""
    return similar.similar_links(read_table(spark, tables_dir, "link_vectors"))


def render_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render_docs(_given(spark, tables_dir).ranked)


def recommend_with_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results of the whole job with given factors, published as a complete snapshot."""
    return _publish(lasting_store(spark), render_docs(_given(spark, tables_dir).ranked))


def recommend_continuous_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render_docs(_given(spark, tables_dir, replace(DEFAULT, scaling="continuous")).ranked)


def recommend_for_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked rows of the users who asked for a result only."""
    asked = read_table(spark, tables_dir, "result_lookups").where(F.col("user_id").isNotNull())
    return _given(spark, tables_dir, only_users=asked.select("user_id")).ranked


# -- results table --------------------------------------------------------------------


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_results")


def parse_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_result_docs(_stored(spark, tables_dir))


def _upsert(spark: SparkSession, tables_dir: str, stale: str) -> DataFrame:
    store = ShareStore(spark, scratch_dir(spark, "store"))
    store.write_results(_stored(spark, tables_dir))
    return _publish(store, render_docs(_given(spark, tables_dir).ranked), stale)


def upsert_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored results overwritten by this run's documents; other users kept."""
    return _upsert(spark, tables_dir, "keep")


def upsert_results_drop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Results table replaced by this run's documents."""
    return _upsert(spark, tables_dir, "drop")


def lookup_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.lookup_results(read_table(spark, tables_dir, "result_lookups"), _stored(spark, tables_dir))


def answer_every_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lookup answered, with popular links where the user has no recommendations."""
    cur = materialize(_shares(spark, tables_dir))
    lookups = read_table(spark, tables_dir, "result_lookups")
    return popular.answer_every_lookup(lookups, _stored(spark, tables_dir), cur.select("user_id", "url"), materialize(shares.link_stats(cur)))


def lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.lookup_misses(read_table(spark, tables_dir, "result_lookups"), _stored(spark, tables_dir))


def serve_after_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookups answered from the results table after this run's upsert."""
    refreshed = upsert_results(spark, tables_dir)
    return results.lookup_results(read_table(spark, tables_dir, "result_lookups"), refreshed)


def stale_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.stale_results(_stored(spark, tables_dir), _log(spark, tables_dir).select("user_id", "url"))


def result_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return results.result_changes(_stored(spark, tables_dir), materialize(_given(spark, tables_dir).ranked))


def rate_stored_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links of stored results that the current factors still support, with their ratings."""
    return results.rate_stored_links(_stored(spark, tables_dir), *_vectors(spark, tables_dir))


def explain_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of their own links speak most for each link in users' stored results."""
    seen = materialize(shares.seen_pairs(_log(spark, tables_dir)).distinct())
    return explain.explain_results(_stored(spark, tables_dir), seen, read_table(spark, tables_dir, "link_vectors"), DEFAULT)


def recommendation_uptake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of the links shown to users they went on to share, by place in the document."""
    lookups, stored = read_table(spark, tables_dir, "result_lookups"), read_table(spark, tables_dir, "stored_results")
    return results.recommendation_uptake(lookups, stored, _log(spark, tables_dir))


def result_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored result, the shares its user and its links received since it was written."""
    return freshness.result_freshness(read_table(spark, tables_dir, "stored_results"), _log(spark, tables_dir))


def kept_stale_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    new_docs = render_docs(_given(spark, tables_dir).ranked)
    users_v, _ = _vectors(spark, tables_dir)
    return results.kept_stale_users(_stored(spark, tables_dir), new_docs, _log(spark, tables_dir), users_v)


def requests_to_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw requests to published results: ingest, then the job with given factors."""
    store = lasting_store(spark)
    _take_in_requests(store, tables_dir)
    return _publish_from_log(store, tables_dir)


def refresh_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A scheduled run on a lasting store: take in new requests, rescore everyone, publish.

    A store that nothing was written to starts with the given log and results;
    later runs build on what is there. Returns the results that lookups read from
    then on; ``updated`` marks the documents of this run.
    """
    store = lasting_store(spark)
    if store.is_new():
        _load(store, tables_dir)
    _take_in_requests(store, tables_dir)
    with store.run() as run:
        store.publish(_documents(store.share_log(), tables_dir), run)
    return store.written_results().select("user_id", "result_json", (F.col("run") == run.id).alias("updated"))


def refresh_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Give users with new shares their results at once, while a run over everyone goes on.

    The quick run knows more of the log, so its documents stand whichever run ends
    first. ``source`` tells where each document comes from.
    """
    store = loaded_store(spark, tables_dir)
    started = Event()

    def run_over_everyone() -> str:
        try:
            with store.run() as run:
                log = store.share_log()
                started.set()
                store.publish(_documents(log, tables_dir), run)
                return run.id
        finally:
            started.set()

    with ThreadPoolExecutor(1) as pool:
        full = pool.submit(inheritable_thread_target(spark)(run_over_everyone))
        started.wait()
        delivery = _take_in_requests(store, tables_dir)
        with store.run() as quick:
            active = store.delivered_log(delivery).select("user_id")
            store.publish(_documents(store.share_log(), tables_dir, active), quick)
        source = F.when(F.col("run") == quick.id, "quick").when(F.col("run") == full.result(), "full").otherwise("stored")
    return store.written_results().select("user_id", "result_json", source.alias("source"))


def restart_after_reset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reset a store while its results are being refreshed, then fill it from new requests.

    Every lookup is asked after the reset and again at the end; nothing from
    before the reset is served.
    """
    store = loaded_store(spark, tables_dir)
    lookups = read_table(spark, tables_dir, "result_lookups")
    started = Event()

    def refresh() -> None:
        try:
            with suppress(StoreReset), store.run() as run:
                started.set()
                store.publish(_documents(store.share_log(), tables_dir), run)
        finally:
            started.set()

    with ThreadPoolExecutor(1) as pool:
        interrupted = pool.submit(inheritable_thread_target(spark)(refresh))
        started.wait()
        store.reset()
        interrupted.result()
    after_reset = materialize(results.lookup_results(lookups, store.results()))
    _take_in_requests(store, tables_dir)
    after_restart = results.lookup_results(lookups, _publish_from_log(store, tables_dir))
    return after_restart.withColumnRenamed("result_json", "after_restart").join(
        after_reset.select("lookup_id", F.col("result_json").alias("after_reset")), "lookup_id"
    ).select("lookup_id", "user_id", "after_reset", "after_restart")


def reset_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the log and results into a store, reset it, and count rows before and after."""
    store = loaded_store(spark, tables_dir)
    before = {"share_log": store.share_log().count(), "results": store.results().count()}
    store.reset()
    after = {"share_log": store.share_log().count(), "results": store.results().count()}
    return spark.createDataFrame(
        [(name, before[name], after[name]) for name in ("share_log", "results")],
        "table_name string, rows_before bigint, rows_after bigint",
    )


# -- reference SQL (DuckDB) of the jobs above, over the input tables registered
# under their names; the tests compare each job with its statement.

CURRENT_SHARES_SQL = shares.CURRENT_SHARES_SQL
LINK_STATS_SQL = shares.LINK_STATS_SQL
TOP_K_SQL = scoring.TOP_K_SQL
_TOP_WITH_LINKS_SQL = ranking.enriched_predictions_sql(TOP_K_SQL, LINK_STATS_SQL)
ENRICHED_PREDICTIONS_SQL = f"""
SELECT user_id, url, title, latest_shared, shared_times, rating FROM ({_TOP_WITH_LINKS_SQL})
"""
_SCALED_SQL = ranking.scaled_signals_sql(_TOP_WITH_LINKS_SQL)
SCALED_SIGNALS_SQL = f"""
SELECT user_id, url, rating_scaled, freshness_scaled, popularity_scaled FROM ({_SCALED_SQL})
"""
RERANKED_SQL = ranking.reranked_sql(_SCALED_SQL)
RERANKED_CONTINUOUS_SQL = ranking.reranked_sql(ranking.scaled_signals_sql(_TOP_WITH_LINKS_SQL, "continuous"))
RERANKED_BY_INDEX_SQL = ranking.reranked_sql(
    ranking.scaled_signals_sql(_TOP_WITH_LINKS_SQL, "integer", "index")
)
RENDERED_RESULTS_SQL = results_json.rendered_results_sql(RERANKED_SQL)
RENDERED_CONTINUOUS_RESULTS_SQL = results_json.rendered_results_sql(RERANKED_CONTINUOUS_SQL)
UPSERTED_RESULTS_SQL = results.upserted_results_sql(RENDERED_RESULTS_SQL, "keep")
UPSERTED_RESULTS_DROP_SQL = results.upserted_results_sql(RENDERED_RESULTS_SQL, "drop")
SERVED_AFTER_REFRESH_SQL = results.looked_up_results_sql(UPSERTED_RESULTS_SQL)
RESULT_CHANGES_SQL = results.result_changes_sql(RENDERED_RESULTS_SQL)
KEPT_STALE_USERS_SQL = results.kept_stale_users_sql(RENDERED_RESULTS_SQL)
RECOMMENDED_FOR_ASKING_USERS_SQL = f"""
SELECT * FROM ({RERANKED_SQL}) WHERE user_id IN (SELECT user_id FROM result_lookups WHERE user_id IS NOT NULL)
"""
RESULTS_FROM_REQUESTS_SQL = f"""
WITH share_log AS ({ingest.INGESTED_ROWS_SQL})
SELECT * FROM ({RENDERED_RESULTS_SQL})
"""
REFRESHED_STORE_SQL = f"""
WITH enlarged AS (SELECT * FROM share_log UNION ALL BY NAME SELECT * FROM ({ingest.INGESTED_ROWS_SQL})),
new_docs AS (WITH share_log AS (SELECT * FROM enlarged) SELECT * FROM ({RENDERED_RESULTS_SQL}))
SELECT user_id, result_json, true AS updated FROM new_docs
UNION ALL
SELECT user_id, result_json, false FROM stored_results WHERE user_id NOT IN (SELECT user_id FROM new_docs)
"""
ANSWERED_LOOKUPS_SQL = popular.answered_lookups_sql(LINK_STATS_SQL)
REFRESHED_ACTIVE_USERS_SQL = f"""
WITH arrived AS ({ingest.INGESTED_ROWS_SQL}),
enlarged AS (SELECT * FROM share_log UNION ALL BY NAME SELECT * FROM arrived),
quick AS (
    WITH share_log AS (SELECT * FROM enlarged)
    SELECT * FROM ({RENDERED_RESULTS_SQL}) WHERE user_id IN (SELECT user_id FROM arrived)
),
everyone AS ({RENDERED_RESULTS_SQL})
SELECT user_id, result_json, 'quick' AS source FROM quick
UNION ALL
SELECT user_id, result_json, 'full' FROM everyone WHERE user_id NOT IN (SELECT user_id FROM quick)
UNION ALL
SELECT user_id, result_json, 'stored' FROM stored_results
WHERE user_id NOT IN (SELECT user_id FROM quick) AND user_id NOT IN (SELECT user_id FROM everyone)
"""
RESTARTED_AFTER_RESET_SQL = f"""
SELECT lookup_id, user_id, '{{}}' AS after_reset, result_json AS after_restart
FROM ({results.looked_up_results_sql(RESULTS_FROM_REQUESTS_SQL)})
"""
RESET_COUNTS_SQL = """
SELECT 'share_log' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after FROM share_log
UNION ALL
SELECT 'results', count(*), 0::BIGINT FROM stored_results
"""
