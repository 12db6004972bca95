"""Mix sources in given proportions, evenly spread from the first word to the last.

The mix is a row of slots of equal size. Slot t belongs to the source into
whose share of the unit interval the golden-ratio point of t falls. These
points fill the interval so evenly that every stretch of the mix, not only the
whole, has the sources in their proportions. Each source's documents are
shuffled once and laid end to end; the source's first slot takes the first
of the equal blocks that fill its slots, its second slot the second block, and
so on, starting over when the source is used up. Documents stay whole: each copy
stands in the slot whose block it starts in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.llm.distributed import OFFSET_BUCKETS, materialised, with_offsets
from sharelens.operators.ids import dense_ids

GOLDEN_RATIO = 0.6180339887498949
SLOT_WORDS = 4096
SLOTS_PER_SOURCE = 2000
INTERVAL_CELLS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    spaced = F.translate(text, "\t\n\x0b\x0c\r", "     ")
    words = F.filter(F.split(spaced, " "), lambda word: word != "")
    return F.coalesce(F.size(words), F.lit(0)).cast("long")


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its ``n``-th word."""
    up_to_word_ends = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(up_to_word_ends, F.lit(1), n.cast("int")), "")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """``(source_id, source, source_size, target)`` from ``(source, size)`` rows.

    Sources in code-point order, null last, weigh ``weights``, repeated as often
    as needed, and share the total size by weight. No target exceeds
    ``max_repeats`` times its source's size: what a source cannot take is shared
    among the others, again by weight, until none is above.
    """
    totals = materialised(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    named = dense_ids(totals.where("source is not null"), "source", "source_id")
    null_id = totals.where("source is not null").count()
    numbered = totals.join(named, "source", "left").withColumn("source_id", F.coalesce("source_id", F.lit(null_id)).cast("long"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_id") % len(weights) + 1).cast("int"))
    limited = materialised(numbered.withColumn("weight", weight).withColumn("limit", F.col("source_size") * max_repeats))
    share, n_full = 0.0, -1
    while True:  # ends: the full sources only ever become more
        full = F.col("weight") * share >= F.col("limit")
        state = limited.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, F.col("limit"))).alias("taken"),
            F.sum(F.when(~full, F.col("weight"))).alias("weights"),
            F.count(F.when(full, 1)).alias("n_full"),
        ).first()
        if state["n_full"] == n_full or not state["weights"]:
            break
        n_full, share = state["n_full"], (state["total"] - (state["taken"] or 0)) / state["weights"]
    target = F.least(F.col("weight") * F.lit(float(share)), F.col("limit")).cast("double")
    return limited.select("source_id", "source", "source_size", target.alias("target"))


def slot_schedule(targets: DataFrame, slots: int) -> DataFrame:
    """``(source_id, nth, slot)``: the source's first slot, its second and so on.

    ``targets`` has ``source_id`` and ``words``. A slot finds its source through
    cells of the unit interval, so the sources may be a table of any size. A
    source whose share is so small that no point falls into it shares the slot
    that lies as far into the mix as its share into the interval.
    """

    def cell(place: Column) -> Column:
        return F.least(F.floor(place * INTERVAL_CELLS), F.lit(INTERVAL_CELLS - 1))

    wanted = targets.where("words > 0").select("source_id", "words", F.lit(0).alias("all"))
    total = F.lit(float(wanted.agg(F.sum("words")).first()[0] or 1))
    shares = with_offsets(wanted, "all", ["source_id"], F.col("words"), "start")
    shares = shares.select("source_id", (F.col("start") / total).alias("low"), ((F.col("start") + F.col("words")) / total).alias("high"))
    cells = shares.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    point = (F.col("id") + 0.5) * GOLDEN_RATIO
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), (point - F.floor(point)).alias("point"))
    points = points.withColumn("cell", cell(F.col("point")))
    owned = points.join(cells, "cell").where("point >= low and point < high").select("slot", "source_id")
    without = shares.join(owned.select("source_id").distinct(), "source_id", "left_anti")
    owned = owned.unionByName(without.select(F.least(F.floor(F.col("low") * slots), F.lit(slots - 1)).alias("slot"), "source_id"))
    return with_offsets(
        owned, "source_id", ["slot"], F.lit(1), "nth", ranges=F.floor(F.col("slot") * OFFSET_BUCKETS / max(slots, 1))
    ).select("source_id", "nth", "slot")


def _placed_documents(
    docs: DataFrame, weights: tuple[int, ...], max_repeats: int, carried: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Every row of ``docs`` with its ``start`` among its source's words, and the schedule of slots."""
    document = F.struct(*(F.col(f"`{c}`") for c in carried))
    sized = docs.select("doc_id", "source", document.alias("document"), word_count(F.col("text")).alias("size"))
    if "text" not in carried:
        sized = materialised(sized)  # a few numbers per document: count the words only once
    targets = source_targets(sized.select("source", "size"), weights, max_repeats)
    targets = materialised(targets.withColumn("words", F.round("target").cast("long")))
    whole = targets.agg(F.sum("words").alias("words"), F.count(F.lit(1)).alias("sources")).first()
    words, sources = whole["words"] or 0, whole["sources"]
    slot_words = max(1, min(SLOT_WORDS, words // max(1, SLOTS_PER_SOURCE * sources)))
    schedule = materialised(slot_schedule(targets, -(-words // slot_words)))
    filled = schedule.groupBy("source_id").agg(F.count(F.lit(1)).alias("n_slots"))
    known = targets.join(filled, "source_id", "left").withColumnRenamed("source", "_source")
    placed = sized.join(known, F.col("source").eqNullSafe(F.col("_source")))
    return with_offsets(placed, "source_id", ["doc_id", "size"], F.col("size"), "start"), schedule


def _position(copy: Column) -> Column:
    """Words of the source that lie before the document, the n-th time around."""
    return F.col("start") + copy * F.col("source_size")


def _taken(copy: Column) -> Column:
    """Words of the document's n-th copy that lie in the blocks of the source's slots."""
    return F.greatest(F.least(F.col("words") - _position(copy), F.col("size")), F.lit(0))


def _block(copy: Column) -> Column:
    """Number of the block in which the document's n-th copy starts; past the last one when it is not in the mix."""
    return F.when(F.col("words") > 0, F.floor(_position(copy).cast("double") * F.col("n_slots") / F.col("words")))


def mix_documents(
    docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3, carried: list[str] | None = None
) -> DataFrame:
    """What the mix takes of each row of ``docs``; the row itself is the struct ``document``.

    ``carried`` names the columns that ``document`` has, by default all. The
    other columns are ``size`` and ``source_size`` in words, the source's
    ``target``, ``copies``, the number of words that each copy of the document
    in the mix has (the last document of a source may be cut), and ``slots``,
    where each of these copies starts. Both are empty for documents that are
    not in the mix, among them those without words. A null source is a source
    of its own. Repeated rows are documents of their own.
    """
    placed, schedule = _placed_documents(docs, weights, max_repeats, carried or docs.columns)
    for copy in range(max_repeats):
        slots = schedule.select("source_id", F.col("nth").alias(f"_nth{copy}"), F.col("slot").alias(f"_slot{copy}"))
        placed = placed.withColumn(f"_nth{copy}", _block(F.lit(copy))).join(slots, ["source_id", f"_nth{copy}"], "left")
    each = F.array(*(F.struct(_taken(F.lit(n)).alias("taken"), F.col(f"_slot{n}").alias("slot")) for n in range(max_repeats)))
    copies = F.filter(each, lambda copy: copy["taken"] > 0)
    return placed.select(
        "document", "size", "source_size", "target", copies["taken"].alias("copies"), copies["slot"].alias("slots")
    )


def mixed_corpus(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The mix itself, in the order of its slots: the columns of ``docs``, a row per copy.

    Texts are cut where a source's target ends.
    """
    placed, schedule = _placed_documents(docs, weights, max_repeats, docs.columns)
    copies = placed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    copy = F.col("copy")
    copies = copies.select(
        "document", "size", "source_id", _position(copy).alias("position"), _taken(copy).alias("taken"), _block(copy).alias("nth")
    )
    mixed = copies.where("taken > 0").join(schedule, ["source_id", "nth"]).orderBy("slot", "source_id", "position")
    text = F.when(F.col("taken") < F.col("size"), first_words(F.col("document.text"), F.col("taken")))
    columns = {c: F.col("document").getField(c) for c in docs.columns}
    return mixed.select(*((F.coalesce(text, c) if name == "text" else c).alias(name) for name, c in columns.items()))
