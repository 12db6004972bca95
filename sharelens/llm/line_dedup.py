"""Drop lines that many documents repeat, with an index that can also forget documents.

The index counts for every line, by a 128-bit hash, how many documents hold it.
That table is exact. Beside it, each shard of the hash space has a cuckoo filter
of its repeated lines. Documents are cleaned in two steps: their lines first
pass the filter of their shard, which drops nearly all lines that are not
repeated, and only the rest is looked up in the table. When documents leave the
corpus, their counts are taken off again, and lines that are no longer repeated
are removed from the filters, which a Bloom filter could not do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharelens.llm.cuckoo import CuckooFilter
from sharelens.llm.distributed import materialised

SHARDS = 256
# A line of very many documents is looked up in so many tasks, each with a copy of the shard's filter.
COPIES = 64


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line without outer ASCII white space and with A-Z as a-z; None under ``min_chars`` code points."""
    line = line.strip()
    if len(line) < min_chars or (not line.isascii() and len(line.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(line.lower())


def line_references(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc_id, line)``: the key of every different line of every document that is long enough."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [{line_key(line, min_chars) for line in t.as_py().split(b"\n")} - {None} for t in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(), [len(k) for k in keys])
            lines = pa.array([key for document in keys for key in document], pa.binary())
            yield pa.record_batch([pa.array(ids, pa.int64()), lines], ["doc_id", "line"])

    named = docs.where("doc_id is not null and text is not null")
    source = named.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return source.mapInArrow(per_batch, "doc_id long, line binary")


def _shard(line: Column) -> Column:
    return F.pmod(F.xxhash64(line), F.lit(SHARDS)).cast("int")


class LineIndex:
    """How many documents hold each line, kept in ``folder`` and changed by whole batches of documents.

    Every change writes a new generation of the table and of the filters beside
    the earlier ones, so a failed change leaves the index as it was. A line
    counts as repeated from ``min_docs`` documents on; lines under ``min_chars``
    code points are never counted.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int = 3, min_chars: int = 20) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self.min_docs, self.min_chars = min_docs, min_chars
        self.generation = 0

    def counts(self) -> DataFrame:
        """``(line, n_docs)``, exact."""
        if not self.generation:
            return self.spark.createDataFrame([], "line binary, n_docs long")
        return self.spark.read.schema("line binary, n_docs long").parquet(f"{self.folder}/counts-{self.generation}")

    def filters(self) -> DataFrame:
        """``(shard, part, table)``: the cuckoo filter of each shard that has repeated lines."""
        schema = "shard int, part int, table binary"
        if not self.generation:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.folder}/filters-{self.generation}")

    def insert(self, docs: DataFrame) -> None:
        """Count the lines of new documents."""
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take documents off again, given as they were inserted."""
        self._change(docs, -1)

    def _change(self, docs: DataFrame, sign: int) -> None:
        batch = line_references(docs, self.min_chars).groupBy("line").agg(F.count(F.lit(1)).alias("n"))
        both = self.counts().select("line", F.col("n_docs").alias("before"), F.lit(0).cast("long").alias("n"))
        both = both.unionByName(batch.select("line", F.lit(0).cast("long").alias("before"), (F.col("n") * sign).alias("n")))
        changed = both.groupBy("line").agg(F.sum("before").alias("before"), F.sum(F.col("before") + F.col("n")).alias("n_docs"))
        following = self.generation + 1
        changed.write.parquet(f"{self.folder}/changes-{following}")
        changed = self.spark.read.schema("line binary, before long, n_docs long").parquet(f"{self.folder}/changes-{following}")
        changed.where("n_docs > 0").select("line", "n_docs").write.parquet(f"{self.folder}/counts-{following}")
        now, before = F.col("n_docs") >= self.min_docs, F.col("before") >= self.min_docs
        crossed = changed.where(now != before).select("line", now.alias("added"))
        self._updated_filters(crossed).write.parquet(f"{self.folder}/filters-{following}")
        self.generation = following

    def _updated_filters(self, crossed: DataFrame) -> DataFrame:
        """The filters after lines became repeated (``added``) or stopped being so."""

        def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard, held = None, CuckooFilter()
            for batch in batches:
                for row_shard, table, line, added in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
                    if row_shard != shard:
                        yield rows(shard, held)
                        shard, held = row_shard, CuckooFilter()
                    if table is not None:
                        held = CuckooFilter([*held.to_bytes(), table])
                    elif added:
                        held.add(line)
                    else:
                        held.remove(line)
            yield rows(shard, held)

        def rows(shard: int | None, held: CuckooFilter) -> pa.RecordBatch:
            tables = held.to_bytes()
            columns = [pa.array([shard] * len(tables), pa.int32()), pa.array(range(len(tables)), pa.int32())]
            return pa.record_batch([*columns, pa.array(tables, pa.binary())], ["shard", "part", "table"])

        nothing = F.lit(None)
        tables = self.filters().select("shard", "part", "table", nothing.cast("binary").alias("line"), F.lit(True).alias("added"))
        lines = crossed.select(
            _shard(F.col("line")).alias("shard"), F.lit(1 << 30).alias("part"), nothing.cast("binary").alias("table"), "line", "added"
        )
        ordered = tables.unionByName(lines).repartition("shard").sortWithinPartitions("shard", "part")
        return ordered.mapInArrow(per_partition, "shard int, part int, table binary")

    def _maybe_repeated(self, references: DataFrame) -> DataFrame:
        """``references`` without the lines that the filters know are not repeated."""

        def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cell, tables, held = None, [], CuckooFilter()
            for batch in batches:
                cells = batch.column(0).to_numpy()
                starts = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]) if len(cells) else []
                for start, end in zip(starts, [*starts[1:], len(cells)]):
                    part = batch.slice(start, end - start)
                    if cells[start] != cell:
                        cell, tables, held = cells[start], [], CuckooFilter()
                    n_tables = len(part) - part.column(2).null_count
                    if n_tables:
                        tables += part.column(2).slice(0, n_tables).to_pylist()
                        held = CuckooFilter(tables)
                        part = part.slice(n_tables)
                    if len(part) and tables:
                        keys = np.frombuffer(b"".join(part.column(4).to_pylist()), np.uint64).reshape(-1, 2)
                        hits = part.filter(pa.array(held.might_hold(keys)))
                        yield pa.record_batch([hits.column(3), hits.column(4)], ["doc_id", "line"])

        nothing = F.lit(None)
        copies = F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1)))
        tables = self.filters().select("shard", "part", "table", copies.alias("copy"))
        tables = tables.select(
            (F.col("shard") * COPIES + F.col("copy")).alias("cell"), "part", "table",
            nothing.cast("long").alias("doc_id"), nothing.cast("binary").alias("line"),
        )
        lines = references.select(
            (_shard(F.col("line")) * COPIES + F.pmod(F.xxhash64("doc_id"), F.lit(COPIES)).cast("int")).alias("cell"),
            F.lit(1 << 30).alias("part"), nothing.cast("binary").alias("table"), "doc_id", "line",
        )
        ordered = tables.unionByName(lines).repartition("cell").sortWithinPartitions("cell", "part")
        return ordered.mapInArrow(per_partition, "doc_id long, line binary")

    def repeated_lines(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, lines)``: the keys of the lines that each document must lose.

        Of all documents in ``docs`` that hold a repeated line, the one with the
        largest doc_id keeps it.
        """
        maybe = materialised(self._maybe_repeated(line_references(docs, self.min_chars)))
        keepers = maybe.groupBy("line").agg(F.max("doc_id").alias("keeper"))
        repeated = self.counts().where(F.col("n_docs") >= self.min_docs).join(keepers, "line").select("line", "keeper")
        repeated = materialised(repeated)  # a plain join of two tables: a line of very many documents is split over tasks
        lost = maybe.join(repeated, "line").where("doc_id <> keeper")
        return lost.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))

    def clean(self, docs: DataFrame) -> DataFrame:
        """``docs`` without the repeated lines, as ``(doc_id, text, n_lines, n_dropped, others)``.

        ``n_lines`` counts the lines before dropping. ``others`` is a struct of
        the remaining columns of ``docs``. A null text stays null and counts as
        one line. Documents without a doc_id take no part and stay as they are.
        Rows that repeat a doc_id count as documents of their own.
        """
        min_chars = self.min_chars

        def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, n_lines, n_dropped = [], [], []
                for text, lost in zip(batch.column(1), batch.column(3)):
                    lines = (text.as_py() or b"").split(b"\n")
                    kept = lines
                    if lost.is_valid:
                        drop = set(lost.as_py())
                        kept = [line for line in lines if line_key(line, min_chars) not in drop]
                    texts.append(b"\n".join(kept).decode("utf-8", "replace") if text.is_valid else None)
                    n_lines.append(len(lines))
                    n_dropped.append(len(lines) - len(kept))
                columns = [pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())]
                names = ["doc_id", "text", "n_lines", "n_dropped", "others"]
                yield pa.record_batch([batch.column(0), *columns, batch.column(2)], names)

        others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")] or [F.lit(None).cast("int").alias("none")]
        source = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.struct(*others).alias("others"))
        marked = source.join(self.repeated_lines(docs), "doc_id", "left")
        kinds = dict(marked.dtypes)
        schema = f"doc_id {kinds['doc_id']}, text string, n_lines long, n_dropped long, others {kinds['others']}"
        return marked.mapInArrow(per_batch, schema)


def drop_repeated_lines(docs: DataFrame, folder: str, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Index all of ``docs`` in the new folder ``folder`` and clean them; see :meth:`LineIndex.clean`."""
    index = LineIndex(docs.sparkSession, folder, min_docs, min_chars)
    index.insert(docs)
    return index.clean(docs)
