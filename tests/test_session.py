"""What computed steps leave behind."""

from __future__ import annotations

import time
from pathlib import Path

from pyspark.sql import functions as F
from sharelens.session import FREE_SHUFFLES_KEY, computed_once


def shuffle_files(spark) -> set[Path]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {file for folder in folders for file in Path(folder.getPath()).rglob("shuffle_*.data")}


def left_over(spark, before: set[Path], allowed: int = 0) -> set[Path]:
    """Shuffle files newer than ``before``, once Spark has had time to remove them in the background."""
    waited_until = time.monotonic() + 10
    while len(shuffle_files(spark) - before) > allowed and time.monotonic() < waited_until:
        time.sleep(0.1)
    return shuffle_files(spark) - before


def test_a_computed_step_frees_its_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(FREE_SHUFFLES_KEY)
    counts = computed_once(spark.range(1000).groupBy((F.col("id") % 10).alias("digit")).count())
    assert not left_over(spark, before)
    assert spark.conf.get(FREE_SHUFFLES_KEY) == setting
    assert {row["count"] for row in counts.collect()} == {100}
