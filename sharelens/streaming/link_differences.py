"""Link statistics kept by what each micro-batch adds, without reading earlier batches.

A batch holds the new current share of every ``(user_id, url)`` it touched. For
each touched URL two small facts are written:

* how many of its sharers are new, so that sharers are counted by adding up;
* its newest shares in this batch, by which the title is chosen.

That is enough, because a pair's share time never decreases, and so neither does a
URL's newest time. A share is only ever withdrawn in favour of one at the same
time or a later one. If it was among the URL's newest, its successor is among the
newest of its own batch, and tells readers which title no longer counts. Older
shares than a batch's newest can never decide a title again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sharelens.schemas import LINKS, SHARES
from sharelens.streaming.changelog import ChangeLog

# ``add`` changes the list of fields that a type was made from, so each gets its own.
WRITES = StructType([*SHARES.fields]).add("request_id", "long").add("pos", "integer")
CHANGED = StructType([*WRITES.fields]).add("is_new", "boolean")
ADDED = StructType().add("url", "string").add("sharers", "long")


def changed_shares(log_stream: DataFrame) -> DataFrame:
    """Current share of every ``(user_id, url)`` in a stream, with its write and whether the pair is new.

    Spark gives all rows of a micro-batch the same current time, and the same again when
    it repeats the batch. A pair seen at one time only is therefore new in this batch.
    """
    newest = F.max(F.struct("shared_at", "request_id", "pos", "title"))
    pairs = log_stream.withColumn("seen_at", F.current_timestamp()).groupBy("user_id", "url").agg(
        newest.alias("w"), F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")
    )
    return pairs.select("user_id", "url", "w.title", "w.shared_at", "w.request_id", "w.pos",
                        (F.col("first_seen") == F.col("last_seen")).alias("is_new"))


class LinkDifferences:
    """Link statistics under ``root``, as one small difference per micro-batch and URL."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._added = ChangeLog(spark, f"{root}/sharers_added", ADDED, ["url"])
        self._newest = ChangeLog(spark, f"{root}/newest_shares", WRITES, ["user_id", "url"])

    def write(self, changed: DataFrame, batch_id: int) -> None:
        """Write what a batch's ``changed`` shares add. The same batch again replaces itself."""
        urls = changed.groupBy("url").agg(F.count_if("is_new").alias("sharers"), F.max("shared_at").alias("shared_at"))
        # Joined by time as well, so the shares of a very popular URL spread over tasks.
        self._newest.write(changed.join(urls.select("url", "shared_at"), ["url", "shared_at"], "left_semi"), batch_id)
        self._added.write(urls, batch_id)

    def current(self) -> DataFrame:
        """The statistics of every URL after the last batch written."""
        last_write = F.max(F.struct("request_id", "pos", "title")).alias("w")
        newest = self._newest.changes().groupBy("url", "shared_at", "user_id").agg(last_write)
        titles = newest.groupBy("url").agg(F.max(F.struct("shared_at", "w.title")).alias("t"))
        sharers = self._added.changes().groupBy("url").agg(F.sum("sharers").alias("shared_times"))
        stats = titles.join(sharers, "url").withColumns({"title": F.col("t.title"), "latest_shared": F.col("t.shared_at")})
        return stats.select(*LINKS.fieldNames())
