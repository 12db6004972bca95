"""Group spelling variants: words that one inserted, deleted or replaced letter turns into each other.

All words are put into two tries, one read forwards and one backwards, whose
nodes are numbered. A word with the letter at one place skipped is then a pair
of two numbers: the node of what comes before and the node of what comes after.
Words that differ in one replaced letter share such a pair, and a word that
lacks a letter has, at the gap, the pair of the longer word that skips it. One
grouping by these pairs finds all neighbours exactly, and a group never holds
more words than there are letters, plus one.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharelens.llm.distributed import materialised
from sharelens.operators.ids import dense_ids

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})
COUNTED_WORDS = 500_000


def _as_typed(doc_id: int | None, run: str, errors: int | None) -> str:
    """``run``, or one in ``errors`` times without a letter that a checksum of document and run picks."""
    if errors is None:
        return run
    h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
    if h % errors:
        return run
    return run[: h % len(run)] + run[h % len(run) + 1 :]


def count_words(docs: DataFrame, errors: int | None = None, min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """``(word, n)``: every word of at least ``min_chars`` letters that occurs ``min_count`` times or more.

    A word is a run of Latin letters with A-Z in lower case. With ``errors``,
    one in so many runs is taken with a letter missing, the same one wherever the
    document repeats it: typing errors that can be made again, to measure how
    well they are found. A null text has no words; a null doc_id counts as an
    empty one; repeated rows count again.
    """

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flushed() -> pa.RecordBatch:
            return pa.record_batch([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for run, n in Counter(RUN.findall((text.as_py() or "").translate(LOWER))).items():
                    word = _as_typed(doc_id, run, errors)
                    if len(word) >= min_chars:
                        counts[word] += n
                if len(counts) > COUNTED_WORDS:
                    yield flushed()
                    counts.clear()
        yield flushed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(per_batch, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def number_trie_nodes(words: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: for every prefix of ``key``, from the empty one to all of it, the number of its trie node.

    ``words`` has a unique ``key`` and a unique number ``id`` from 0 up. In
    sorted order, a word makes new nodes for the prefixes that it does not share
    with the word before it, and numbers them after itself. Words are sorted in
    ranges. A prefix that reaches into a second range is numbered after the
    first range that has it, which every task can tell from the ranges' first
    and last words.
    """
    ranged = materialised(words.repartitionByRange(key).withColumn("range", F.spark_partition_id()))
    # Two words per range.
    ends = sorted(tuple(r) for r in ranged.groupBy("range").agg(F.min(key), F.max(key)).collect())
    place = {number: i for i, (number, _, _) in enumerate(ends)}
    firsts, lasts = [first for _, first, _ in ends], [last for _, _, last in ends]

    def per_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, previous, nodes = None, "", []
        for batch in batches:
            rows = []
            for number, word, word_id in zip(*(batch.column(c).to_pylist() for c in ("range", key, "id"))):
                if place[number] != at:
                    at, previous, nodes = place[number], "", [0]
                    beside = [lasts[at - 1] if at else "", firsts[at + 1] if at + 1 < len(firsts) else ""]
                known = len(commonprefix([previous, word]))
                shared = max(len(commonprefix([other, word])) for other in beside)
                nodes = nodes[: known + 1]
                for depth in range(known + 1, len(word) + 1):
                    # Even numbers follow a range, odd ones a word; the depth tells nodes of one word apart.
                    after = 2 * bisect_left(lasts, word[:depth]) if depth <= shared else 2 * word_id + 1
                    nodes.append(after << 24 | depth)
                rows.append(nodes)
                previous = word
            yield pa.record_batch([*batch.columns, pa.array(rows, pa.list_(pa.int64()))], [*batch.schema.names, out])

    sorted_words = ranged.repartition("range").sortWithinPartitions("range", key)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in ranged.dtypes)
    return sorted_words.mapInArrow(per_range, f"{schema}, `{out}` array<bigint>").drop("range")


def spelling_neighbours(words: DataFrame) -> DataFrame:
    """``(word, n, n_near, best)`` of all ``words`` (``word``, ``n``) that have a neighbour.

    ``n_near`` counts the words at one edit's distance, and ``best`` is the
    struct ``(n, word)`` of the most frequent of them, the smallest of equals.
    """
    numbered = materialised(words.join(dense_ids(words, "word"), "word").withColumn("drow", F.reverse("word")))
    tries = number_trie_nodes(number_trie_nodes(numbered, "word", "before"), "drow", "behind")
    length = F.length("word")
    # A letter that repeats the one before it is not skipped for deletions: that would give the same word again.
    skipped = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.struct(
            F.get("before", i - 1).alias("head"),
            F.get("behind", length - i).alias("tail"),
            (F.substring("word", i, F.lit(1)) != F.substring("word", i - 1, F.when(i > 1, 1).otherwise(0))).alias("first"),
            F.lit(False).alias("gap"),
        ),
    )
    gaps = F.transform(
        F.sequence(F.lit(0), length),
        lambda i: F.struct(
            F.get("before", i).alias("head"), F.get("behind", length - i).alias("tail"), F.lit(False).alias("first"), F.lit(True).alias("gap")
        ),
    )
    places = tries.select("word", "n", F.inline(F.concat(skipped, gaps)))
    entry = F.struct((-F.col("n")).alias("less"), "word")
    group = Window.partitionBy("head", "tail")
    ranked = group.orderBy(F.col("gap"), entry).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    letter, longer, shorter = ~F.col("gap"), F.col("first"), F.col("gap")
    best = F.first(entry).over(ranked)
    found = places.select(
        "word", "n", "gap", "first", entry.alias("own"), best.alias("best"), F.nth_value(entry, 2).over(ranked).alias("second"),
        F.sum(letter.cast("long")).over(group).alias("letters"),
        F.sum(longer.cast("long")).over(group).alias("longer"),
        F.min(F.when(longer, entry)).over(group).alias("best_longer"),
        F.min(F.when(shorter, entry)).over(group).alias("shorter"),
    )
    replaced = F.when(F.col("letters") > 1, F.when(F.col("best") == F.col("own"), F.col("second")).otherwise(F.col("best")))
    near = found.select(
        "word", "n",
        F.when(F.col("gap"), F.col("longer"))
        .otherwise(F.col("letters") - 1 + (F.col("first") & F.col("shorter").isNotNull()).cast("long")).alias("near"),
        F.when(F.col("gap"), F.col("best_longer")).otherwise(F.least(replaced, F.when(F.col("first"), F.col("shorter")))).alias("best"),
    )
    summed = near.where("near > 0").groupBy("word", "n").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return summed.select("word", "n", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.word").alias("best"))


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every one of the distinct ``words`` with its count ``n``.

    ``form`` is the most frequent neighbour when it occurs at least ``ratio``
    times as often as the word, else null; ``root`` is where following the forms
    ends. Other columns are ignored, rows without a word are left out, and an
    empty table gives no rows.
    """
    words = materialised(words.where("word is not null").select("word", "n"))
    near = spelling_neighbours(words).select("word", "n_near", "best")
    corrected = F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    formed = materialised(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            corrected["word"].alias("form"), corrected["n"].alias("form_n"),
        )
    )
    # Each form is ``ratio`` times as frequent as the word, so chains are short; every step doubles the reach.
    steps = formed.where("form is not null").select("word", F.col("form").alias("root"))
    roots = steps
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = materialised(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = steps = reached.select("word", "root")
        if reached.where("moved").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
