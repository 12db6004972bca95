"""The share store: a log of share requests, results per user, and table snapshots.

Layout under ``root``::

    commits/commit=<id>/          one row that makes a folder below visible
    deliveries/<id>/<table>/      share-log rows and requests taken in together
    results/<id>/                 the documents that one run wrote
    <table>/<id>/                 a complete snapshot of a table

Whatever is written gets a folder of its own and becomes visible by one commit,
written to a folder of its own too. Writers therefore never touch each other's
files, and readers never see a part of anything. Nothing is copied or deleted:

* a run publishes only its own documents, and readers take each user's newest.
  Newest means computed from more of the log, so a slow run over an old log
  does not displace a quick one over a newer log, whichever ends first;
* a request is taken in once, by its id, however often it is delivered;
* a reset starts a new epoch. Readers see the commits of the current epoch only,
  so a run that began before a reset cannot bring anything back.
"""

from __future__ import annotations

import hashlib
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sharelens.schemas import REJECTED, RESULTS, SHARE_LOG, SHARES



def _schema(**kinds: str) -> StructType:
    schema = StructType()
    for name, kind in kinds.items():
        schema.add(name, kind)
    return schema


COMMIT = _schema(
    kind="string", epoch="string", number="long", at_ms="long", folder="string", key="string", tables="string", complete="boolean", replaces="string"
)
REQUESTS = _schema(request_id="long", reason="string", body="string")
WRITTEN = _schema(user_id="string", result_json="string", log_size="long", at_ms="long", run="string")

_running: dict[str, list[Run]] = {}
_lock = threading.Lock()


class StoreReset(RuntimeError):
    """The store was reset while a run was under way; the run has published nothing."""


@dataclass
class Run:
    """One computation of results: the epoch it belongs to, and how many deliveries its log has."""

    epoch: str
    log_size: int
    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    stopped: bool = False


class ShareStore:
    """Tables of one recommender deployment under a shared folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    # -- commits ------------------------------------------------------------------
    def _commits(self) -> tuple[str, list[Row]]:
        """The current epoch and its commits, oldest first: one small row for everything ever written."""
        try:
            rows = self.spark.read.schema(COMMIT).parquet(f"{self.root}/commits").select(*COMMIT.fieldNames()).collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return "", []
            raise
        rows.sort(key=lambda row: (row.number, row.at_ms, row.folder))
        epoch = next((row.folder for row in reversed(rows) if row.kind == "reset"), "")
        return epoch, [row for row in rows if row.epoch == epoch and row.kind != "reset"]

    def _commit(self, kind: str, epoch: str, folder: str, **values) -> int:
        """Make ``folder`` visible; returns its number among the commits of its kind."""
        current, commits = self._commits()
        if kind != "reset" and epoch != current:
            raise StoreReset(f"{self.root} was reset since this run began")
        number = 1 + max((row.number for row in commits if row.kind == kind), default=0)
        if kind == "reset":
            number = time.time_ns()  # resets are told apart over all epochs
        row = {"kind": kind, "epoch": epoch, "number": number, "at_ms": int(time.time() * 1000), "folder": folder, **values}
        columns = [F.lit(row.get(f.name)).cast(f.dataType).alias(f.name) for f in COMMIT.fields]
        self.spark.range(0, 1, 1, 1).select(*columns).write.parquet(f"{self.root}/commits/commit={uuid.uuid4().hex}")
        return number

    def is_new(self) -> bool:
        """Whether nothing was ever written here, not even a reset."""
        return self._commits() == ("", [])

    def _read(self, paths: list[str], schema: StructType) -> DataFrame:
        if paths:
            return self.spark.read.schema(schema).parquet(*paths)
        # Known to be empty when a query is planned, so that joins with it fall away.
        return self.spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields)).where(F.lit(False))

    # -- runs -----------------------------------------------------------------------
    @contextmanager
    def run(self) -> Iterator[Run]:
        """A run over the log as it is now. A reset by the same application stops its jobs and raises StoreReset here."""
        epoch, commits = self._commits()
        run = Run(epoch, len(self._deliveries(commits)))
        context, tag = self.spark.sparkContext, f"run-{run.id}"
        with _lock:
            _running.setdefault(self.root, []).append(run)
        context.addJobTag(tag)
        try:
            yield run
        except Exception as err:
            if run.stopped and not isinstance(err, StoreReset):
                raise StoreReset(f"{self.root} was reset since this run began") from err
            raise
        finally:
            context.removeJobTag(tag)
            with _lock:
                _running[self.root].remove(run)

    # -- results --------------------------------------------------------------------
    def publish(self, documents: DataFrame, run: Run, complete: bool = False) -> int:
        """Add a run's documents; users it has none for keep theirs, or lose them if the run is ``complete``.

        Documents are laid out by ranges of ``user_id``, so that looking up a few
        users skips most files.
        """
        folder, at_ms = uuid.uuid4().hex, int(time.time() * 1000)
        marks = {"log_size": F.lit(run.log_size).cast("long"), "at_ms": F.lit(at_ms).cast("long"), "run": F.lit(run.id)}
        rows = documents.select("user_id", "result_json").checkpoint(eager=True).withColumns(marks)
        rows.orderBy("user_id").write.parquet(f"{self.root}/results/{folder}")
        key = f"{run.log_size:020d} {at_ms:020d} {run.id}"
        return self._commit("results", run.epoch, folder, key=key, complete=complete)

    def written_results(self) -> DataFrame:
        """Each user's newest document, with the ``run`` that wrote it."""
        folders = [row.folder for row in self._result_commits()]
        rows = self._read([f"{self.root}/results/{folder}" for folder in folders], WRITTEN)
        if len(folders) < 2:
            return rows
        newest = F.max_by(F.struct("result_json", "log_size", "at_ms", "run"), F.struct("log_size", "at_ms", "run")).alias("newest")
        return rows.groupBy("user_id").agg(newest).select("user_id", "newest.*")

    def _result_commits(self) -> list[Row]:
        runs = [row for row in self._commits()[1] if row.kind == "results"]
        replaced = {folder for row in runs for folder in (row.replaces or "").split()}
        cleared = max((row.key for row in runs if row.complete), default="")
        return [row for row in runs if row.folder not in replaced and row.key >= cleared]

    def results(self) -> DataFrame:
        return self.written_results().select(*RESULTS.fieldNames())

    def write_results(self, results: DataFrame) -> int:
        """Replace all documents."""
        with self.run() as run:
            return self.publish(results, run, complete=True)

    def compact_results(self) -> None:
        """Merge the documents of all runs so far into one folder, which keeps lookups fast after many runs."""
        epoch, runs = self._commits()[0], self._result_commits()
        if len(runs) > 1:
            folder = uuid.uuid4().hex
            self.written_results().checkpoint(eager=True).orderBy("user_id").write.parquet(f"{self.root}/results/{folder}")
            self._commit("results", epoch, folder, key=max(row.key for row in runs), complete=False, replaces=" ".join(row.folder for row in runs))

    # -- snapshots ------------------------------------------------------------------
    def write_snapshot(self, table: str, df: DataFrame) -> int:
        """Write ``df`` as a complete new version of ``table``."""
        epoch, folder = self._commits()[0], uuid.uuid4().hex
        df.write.parquet(f"{self.root}/{table}/{folder}")
        return self._commit(table, epoch, folder)

    def read_snapshot(self, table: str, schema: StructType) -> DataFrame:
        """The newest version of ``table``; empty if there is none."""
        folders = [row.folder for row in self._commits()[1] if row.kind == table]
        return self._read([f"{self.root}/{table}/{folder}" for folder in folders[-1:]], schema)

    def write_shares(self, shares: DataFrame) -> int:
        return self.write_snapshot("current_shares", shares.select(*SHARES.fieldNames()))

    def shares(self) -> DataFrame:
        return self.read_snapshot("current_shares", SHARES)

    # -- share log ------------------------------------------------------------------
    def deliver(self, tables: dict[str, DataFrame], key: str | None = None, epoch: str | None = None) -> None:
        """Add rows to ``share_log`` and ``requests``, all at once; a delivery with the ``key`` of an earlier one replaces it."""
        epoch, folder = self._commits()[0] if epoch is None else epoch, uuid.uuid4().hex
        for name, rows in tables.items():
            rows.write.parquet(f"{self.root}/deliveries/{folder}/{name}")
        self._commit("delivery", epoch, folder, key=key or folder, tables=" ".join(tables))

    @staticmethod
    def _deliveries(commits: list[Row]) -> list[Row]:
        return list({row.key: row for row in commits if row.kind == "delivery"}.values())

    def _delivered(self, table: str, schema: StructType, only: str | None = None, but: str | None = None) -> DataFrame:
        rows = [row for row in self._deliveries(self._commits()[1]) if table in row.tables.split()]
        rows = [row for row in rows if only in (None, row.key) and (but is None or row.key != but)]
        return self._read([f"{self.root}/deliveries/{row.folder}/{table}" for row in rows], schema)

    @staticmethod
    def batch_key(batch_id: int, source: str) -> str:
        """Key of a delivery that is the batch ``batch_id`` of ``source``, such as a stream's checkpoint folder."""
        return f"{hashlib.sha256(source.encode()).hexdigest()} {batch_id}"

    def append_log(self, rows: DataFrame, batch_id: int, source: str) -> None:
        """Add the rows of one batch of ``source`` to the log; writing the same batch again replaces it."""
        self.deliver({"share_log": rows.select(*SHARE_LOG.fieldNames())}, self.batch_key(batch_id, source))

    def share_log(self) -> DataFrame:
        return self._delivered("share_log", SHARE_LOG)

    def delivered_log(self, key: str) -> DataFrame:
        """The log rows that the delivery ``key`` added."""
        return self._delivered("share_log", SHARE_LOG, only=key)

    def requests(self, only: str | None = None, but: str | None = None) -> DataFrame:
        """``(request_id, reason, body)`` of every request taken in; rejected ones have a reason and their body.

        ``only`` asks for the delivery of that key, ``but`` for all others.
        """
        return self._delivered("requests", REQUESTS, only, but)

    def quarantined(self) -> DataFrame:
        """Rejected requests with their reasons."""
        return self.requests().where("reason is not null").select(*REJECTED.fieldNames())

    # -- reset ----------------------------------------------------------------------
    def stream_name(self, source: str) -> str:
        """Name of a stream that writes to this store, by which a reset finds it."""
        return f"{self.root}#{source}"

    def reset(self) -> None:
        """Stop this application's streams and runs into the store, then empty all its tables, keeping their schemas.

        Runs of other applications go on, but can publish nothing any more.
        """
        for query in self.spark.streams.active:
            if query.name and query.name.startswith(self.stream_name("")):
                query.stop()
        with _lock:
            for run in _running.get(self.root, []):
                run.stopped = True
                self.spark.sparkContext.cancelJobsWithTag(f"run-{run.id}")
        self._commit("reset", "", uuid.uuid4().hex)
