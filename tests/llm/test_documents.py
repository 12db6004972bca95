"""Operators on documents against plain Python versions of what they compute, odd rows included."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import uuid
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sharelens.llm import jobs, line_dedup, mixing, packing, paragraph_sketch, simhash
from sharelens.llm.components import connected_components
from sharelens.llm.cuckoo import CuckooFilter
from tests.llm.rows import LINE, STORY, documents, empty_documents, odd_documents, with_clashing_columns

WHITE = " \t\n\x0b\x0c\r"
AZ = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def small(spark, data_root: Path):
    return spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))


def index_folder(spark) -> str:
    return f"{spark.conf.get('spark.checkpoint.dir')}/lines-{uuid.uuid4().hex}"


# -- near duplicates ------------------------------------------------------------------


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(AZ))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int], max_bits: int) -> list[int]:
    """Index of the first fingerprint that each one is connected to."""
    root = list(range(len(prints)))
    for _ in prints:
        before = list(root)
        for i, j in combinations(range(len(prints)), 2):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    return root


def test_any_four_byte_positions_hold_a_listed_triple():
    triples = [set(t) for t in simhash.position_triples()]
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_near_duplicate_groups_match_all_pairs(spark, small):
    rows = small.orderBy("doc_id").select("doc_id", "text").collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    root = plain_components(prints, 4)
    expected = {(r.doc_id, p, rows[root[i]].doc_id) for i, (r, p) in enumerate(zip(rows, prints))}
    found = simhash.near_duplicate_groups(small).collect()
    assert {(r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found} == expected


def test_long_lists_link_as_all_pairs_would():
    # A ball of near copies around one fingerprint, and unrelated ones in the same list.
    rng = np.random.default_rng(5)
    flips = [sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in range(60)]
    members = np.unique(np.array([12345 ^ f for f in flips] + rng.integers(1 << 62, size=40).tolist(), np.uint64))
    one, other = simhash.links_in_lists(np.zeros(len(members), np.int64), members, 4)
    prints = [int(m) for m in members]
    root, linked = plain_components(prints, 4), {m: m for m in prints}

    def end(m: int) -> int:
        return m if linked[m] == m else end(linked[m])

    for a, b in zip(one.tolist(), other.tolist()):
        assert (a ^ b).bit_count() <= 64
        linked[end(a)] = end(b)
    groups = defaultdict(set)
    for m, r in zip(prints, root):
        groups[r].add(end(m))
    assert all(len(ends) == 1 for ends in groups.values())
    assert len({end(m) for m in prints}) == len(groups)


def test_near_duplicates_with_odd_rows(spark):
    docs = with_clashing_columns(odd_documents(spark))
    groups = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert groups[(2, 1)] == 2 and groups[(5, 3)] == 1 and groups[(None, 1)] == 1 and groups[(None, 3)] == 1
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(kept.columns) == sorted(docs.columns)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 3, 6, 7, 8, 9]
    assert simhash.near_duplicate_groups(empty_documents(spark)).count() == 0


def test_different_texts_under_one_id_both_stay(spark):
    other = " ".join(f"word{i}" for i in range(40))
    kept = simhash.drop_near_duplicates(documents(spark, [(1, STORY), (1, other), (1, STORY), (2, other)]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, STORY), (1, other)]


def test_connected_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (5, 4), (4, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    expected = {i: 20 for i in range(20, 61)} | {i: 100 for i in range(100, 140)} | {4: 4, 5: 4}
    assert {r.node: r.component for r in found} == expected and len(found) == len(expected)


# -- repeated lines -------------------------------------------------------------------


def test_repeated_lines_match_a_plain_count(spark, small):
    texts = {r.doc_id: r.text or "" for r in small.collect()}
    key = lambda line: line.strip(WHITE).translate(AZ)
    held = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            if len(key(line)) >= 20:
                held[key(line)].add(doc_id)
    for row in line_dedup.drop_repeated_lines(small, index_folder(spark)).collect():
        lines = texts[row.doc_id].split("\n")
        kept = [x for x in lines if len(held[key(x)]) < 3 or max(held[key(x)]) == row.doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_repeated_lines_with_odd_rows(spark):
    docs = with_clashing_columns(odd_documents(spark))
    cleaned = line_dedup.drop_repeated_lines(docs, index_folder(spark))
    rows = {r.doc_id: r for r in cleaned.where("doc_id is not null").collect()}
    assert rows[6].text == "Été à la plage, naïve façade." and rows[6].n_dropped == 2
    assert rows[7].text == "something else" and LINE.upper() in rows[8].text
    assert (rows[3].text, rows[3].n_lines) == (None, 1) and (rows[4].text, rows[4].n_lines) == ("", 1)
    assert cleaned.count() == docs.count() and rows[1].others.line == "clash"
    assert line_dedup.drop_repeated_lines(empty_documents(spark), index_folder(spark)).count() == 0


def test_deleting_documents_restores_the_line_index(spark):
    first = documents(spark, {1: LINE, 2: f"{LINE}\n{STORY}"})
    second = documents(spark, {3: LINE, 4: STORY})
    index = line_dedup.LineIndex(spark, index_folder(spark))
    index.insert(first)
    before = {(r.line, r.n_docs) for r in index.counts().collect()}
    assert index.repeated_lines(first).count() == 0
    index.insert(second)
    assert {r.doc_id for r in index.repeated_lines(first.union(second)).collect()} == {1, 2}
    index.delete(second)
    assert {(r.line, r.n_docs) for r in index.counts().collect()} == before
    assert index.repeated_lines(first).count() == 0


def test_cuckoo_filter_holds_what_was_added_and_forgets_what_was_removed():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(5000)]
    held = CuckooFilter()
    for key in keys[:3000]:
        held.add(key)
    halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    held = CuckooFilter(held.to_bytes())
    assert held.might_hold(halves[:3000]).all() and held.might_hold(halves[3000:]).mean() < 0.01
    for key in keys[:1500]:
        held.remove(key)
    assert held.might_hold(halves[1500:3000]).all() and held.might_hold(halves[:1500]).mean() < 0.01


def test_removing_a_key_keeps_an_equal_mark_in_another_table():
    one, two = (place.to_bytes(8, "little") + (1).to_bytes(8, "little") for place in (0, 4))
    small, large = CuckooFilter([bytes(4 * 8)]), CuckooFilter([bytes(16 * 8)])
    small.add(one)
    large.add(two)
    held = CuckooFilter([*small.to_bytes(), *large.to_bytes()])
    held.remove(two)
    assert held.might_hold(np.frombuffer(one, np.uint64).reshape(1, 2)).all()


# -- packing --------------------------------------------------------------------------


def checked_packing(rows, capacity: int) -> int:
    """Number of sequences; every one is filled from its start without gaps or overlaps."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= capacity
    return len(sequences)


@pytest.mark.parametrize("table", ["sf0.001", "made up"])
def test_pieces_hold_the_tokenizer_s_ids_and_fill_sequences(spark, small, table):
    docs = small if table == "sf0.001" else with_clashing_columns(odd_documents(spark)).where("doc_id <> 2")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs, jobs.word_vocabulary(), 2048).collect()
    expected = set()
    for doc in docs.collect():
        ids = [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected.add((doc.doc_id, piece, start, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))))
    if table == "sf0.001":
        assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == expected
    assert len(rows) >= len(expected)
    assert checked_packing(rows, 2048) <= -(-sum(r.length for r in rows) // 2048) + 2


def test_words_have_the_ids_of_the_whole_text():
    words = packing.word_ids(jobs.word_vocabulary())
    tokenizer = Tokenizer.from_file(jobs.word_vocabulary())
    texts = ["it's don't, we'll.", "Été. ÉTÉ, ΟΔΟΣ.", "a\x1cb c\x85d e", "İstanbul, ſ ffi.", ".,., ...", "12,345.67. v2,", "日本語。ok", ""]
    for text in texts:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert words.of_text(text) == struct.pack(f"<{len(ids)}I", *ids), text


def fewest_bins(lengths: list[int], capacity: int) -> int:
    """Optimal number of bins by trying every place for every piece."""
    best = len(lengths)

    def place(i: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            rest = list(rooms)
            rest.remove(room)
            place(i + 1, tuple(sorted([*rest, room - lengths[i]])))
        place(i + 1, tuple(sorted([*rooms, capacity - lengths[i]])))

    lengths = sorted(lengths, reverse=True)
    place(0, ())
    return best


def test_dominance_reduction_loses_no_optimal_packing():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = rng.integers(1, 21, rng.integers(1, 9)).tolist()
        fixed, left = packing.dominance_reduction(Counter(lengths), 20)
        remaining = [length for length, n in left.items() for _ in range(n)]
        assert sum(p.bins for p in fixed) + fewest_bins(remaining, 20) == fewest_bins(lengths, 20), lengths
        plan = packing.plan_packing(Counter(lengths), 20)
        placed = Counter()
        for pattern in plan:
            assert sum(length * n for length, n in pattern.pieces) <= 20
            for length, n in pattern.pieces:
                placed[length] += n * pattern.bins
        assert placed == Counter(lengths)


def test_as_many_filled_sequences_as_room_stay_open():
    plan = packing.best_fit({1000: 4096, 24: 4096}, 2048)
    assert sum(pattern.bins for pattern in plan) == 2048


def test_empty_corpus_packs_into_nothing(spark):
    assert packing.pack_documents(empty_documents(spark), jobs.word_vocabulary()).count() == 0


# -- fingerprints of versions ---------------------------------------------------------


def test_versions_are_compared_with_the_next_document(spark, small):
    texts = {r.doc_id: r.text or "" for r in small.collect()}
    ids = sorted(texts)
    following = dict(zip(ids, [*ids[1:], ids[0]]))
    rows = paragraph_sketch.compare_with_edits(small).collect()
    assert sorted(r.doc_id for r in rows) == ids
    for row in rows:
        text, other = texts[row.doc_id], texts[following[row.doc_id]]
        edited = text[: len(text) - len(text) // 4] + other[: len(text) // 4]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        one, two, three = (set(paragraph_sketch.digests(t)) for t in (text, edited, other))
        assert row.near_edited == pytest.approx(len(one & two) / len(one | two) if one | two else 1.0)
        assert row.near_next == pytest.approx(len(one & three) / len(one | three) if one | three else 1.0)


@pytest.mark.parametrize(
    "text",
    [
        "One short sentence. Then a second one. And here is a third. The last one will change.",
        " ".join(f"word{i}" for i in range(60)),
        "same " * 100,
    ],
)
def test_a_short_text_with_another_end_is_still_alike(text):
    edited = text[: -(len(text) // 4)] + "X" * (len(text) // 4)
    one, other = map(paragraph_sketch.Sketch.of, (text, edited))
    assert 0 < paragraph_sketch.likeness(one, other) < 1


def test_versions_with_odd_rows(spark):
    docs = with_clashing_columns(odd_documents(spark))
    rows = paragraph_sketch.compare_with_edits(docs).collect()
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in docs.collect())
    same = {r.fingerprint for r in rows if r.doc_id in (1, 2)}
    assert len(same) == 1
    alone = paragraph_sketch.compare_with_edits(documents(spark, {1: STORY})).collect()
    assert len(alone) == 1 and alone[0].near_next == 1.0
    assert paragraph_sketch.compare_with_edits(empty_documents(spark)).count() == 0


def test_many_short_lines_have_different_digests():
    """Lines of one to three letters, each many times over."""
    text = "\n".join("abcdefgh"[i % 8] * (1 + i % 3) for i in range(3000))
    assert len(set(paragraph_sketch.digests(text))) == 3000
    one, other = map(paragraph_sketch.Sketch.of, (text, "a\nb"))
    assert paragraph_sketch.likeness(one, other) == pytest.approx(2 / 3000)


def test_peeling_recovers_the_differing_paragraphs():
    one, two = (paragraph_sketch.digests("\n".join(f"paragraph {i}" for i in r)) for r in (range(40), range(5, 43)))
    found = None
    size = 12
    while found is None:
        found = paragraph_sketch.differing(paragraph_sketch.lookup_table(one, size), paragraph_sketch.lookup_table(two, size))
        size *= 2
    assert found == (set(one) - set(two), set(two) - set(one))


# -- source mix -----------------------------------------------------------------------


def test_sources_meet_their_targets(spark):
    sizes = {"a": 400, "b": 40, "c": 900, "d": 300, None: 60}
    rows = [(i, "w " * 10, source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n // 10))]
    mixed = mixing.mix_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    # By hand: 1700 words at weights 1, 2, 3, 1, 2; b stops at 120, null (last, weight 2) at 180.
    targets = {"a": 280.0, "b": 120.0, "c": 840.0, "d": 280.0, None: 180.0}
    taken = defaultdict(int)
    for row in mixed:
        assert row.size == 10 and sum(row.copies) <= 30 and row.source_size == sizes[row.document.source]
        assert row.target == pytest.approx(targets[row.document.source])
        taken[row.document.source] += sum(row.copies)
    assert dict(taken) == {source: round(target) for source, target in targets.items()}


def test_slots_of_a_source_are_spread_evenly(spark):
    targets = spark.createDataFrame([(0, 100), (1, 300), (2, 600)], "source_id long, words long")
    slots = sorted((r.slot, r.source_id, r.nth) for r in mixing.slot_schedule(targets, 1000).collect())
    assert [s for s, _, _ in slots] == list(range(1000))
    for start in range(0, 1000, 100):
        here = Counter(source for _, source, _ in slots[start : start + 100])
        assert all(abs(here[source] - share) <= 3 for source, share in ((0, 10), (1, 30), (2, 60)))
    for source in range(3):
        assert [nth for _, s, nth in slots if s == source] == list(range(sum(s == source for _, s, _ in slots)))


def test_every_copy_has_a_slot_and_the_mix_is_in_their_order(spark):
    sizes = {"a": 3000, "b": 300, "c": 3000, "tiny": 1}
    rows = [(i, "w " * min(n, 10), s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(-(-n // 10))) for n in [sizes[s]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    places = defaultdict(list)
    for row in mixing.mix_documents(docs).collect():
        assert len(row.slots) == len(row.copies) and None not in row.slots and row.slots == sorted(row.slots)
        for slot in row.slots:
            places[row.document.doc_id].append(slot)
    assert max(map(len, places.values())) == 3
    mixed = mixing.mixed_corpus(docs).collect()
    seen = defaultdict(int)
    order = []
    for row in mixed:
        order.append(places[row.doc_id][seen[row.doc_id]])
        seen[row.doc_id] += 1
    assert order == sorted(order) and seen == {doc_id: len(slots) for doc_id, slots in places.items() if slots}
    whole = Counter(row.source for row in mixed)
    for start in range(0, len(mixed) - 100, 100):
        here = Counter(row.source for row in mixed[start : start + 100])
        assert all(abs(here[source] - 100 * n / len(mixed)) <= 4 for source, n in whole.items())


def test_the_mix_has_the_words_that_were_taken(spark):
    docs = with_clashing_columns(odd_documents(spark))
    taken = mixing.mix_documents(docs).select(F.explode("copies").alias("n")).agg(F.sum("n")).first()[0]
    mixed = mixing.mixed_corpus(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(mixing.word_count(F.col("text")).alias("n")).agg(F.sum("n")).first()[0] == taken
    assert mixing.mix_documents(docs).count() == docs.count()
    assert mixing.mixed_corpus(empty_documents(spark)).count() == 0
