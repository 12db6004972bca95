"""A keyed table kept as a log of per-micro-batch changes.

A stateful streaming aggregate in update mode emits, for every key a batch
touched, the key's new value. Each batch's changes are written to their own
folder ``batch=<id>``; writing a batch again (a replay after a failure)
replaces that folder with the same rows, so nothing is written twice. The
current table is, per key, the row of the greatest batch id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


class ChangeLog:
    """Changes of a table with key columns ``keys`` and fixed ``schema``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        changes.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")

    def batch(self, batch_id: int) -> DataFrame:
        """The changes of one written batch."""
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/batch={batch_id}")

    def changes(self) -> DataFrame:
        """The changes of all batches, with their ``batch`` ids."""
        schema = StructType([*self.schema.fields, StructField("batch", LongType())])
        try:
            return self.spark.read.schema(schema).parquet(self.root)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def current(self) -> DataFrame:
        """Per key, the row written by the latest batch."""
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = F.max_by(F.struct(*values), F.col("batch")).alias("v")
        return self.changes().groupBy(*self.keys).agg(latest).select(*self.keys, *[F.col(f"v.{c}").alias(c) for c in values])
