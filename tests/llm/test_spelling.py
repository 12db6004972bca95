"""Spelling variants against a plain comparison of all pairs of words."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sharelens.llm import jobs
from sharelens.llm.spelling import count_words, number_trie_nodes, spelling_variants
from tests.llm.rows import empty_documents, odd_documents, with_clashing_columns


def plain_counts(rows, errors):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if errors and h % errors == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    rows = set()
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, counts[w], len(near[w]), counts.get(form.get(w))))
    return rows


def variants_of(spark, counts):
    return {tuple(r) for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}


def test_documents_match_a_comparison_of_all_pairs(spark, data_root):
    tables = str(data_root / "sf0.001")
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    assert {tuple(r) for r in jobs.spelling_groups(spark, tables).collect()} == plain_variants(plain_counts(docs, 31))


def test_words_of_few_letters(spark):
    """Repeated letters, every kind of edit, ties and chains of forms."""
    words = [f"{a}{b}{c}{d}" for a in ("", "a", "b", "aa") for b in "ab" for c in ("", "a", "ab", "ba", "é") for d in ("bbb", "aba")]
    counts = {w: 10 ** (i % 5) * 2 for i, w in enumerate(dict.fromkeys(words))}
    counts["a" * 3000] = 2
    counts["a" * 2999] = 50
    assert variants_of(spark, counts) == plain_variants(counts)


def test_one_number_per_prefix_across_ranges(spark):
    words = sorted({f"{'a' * (i % 7)}{'ab' * (i % 5)}{i:b}" for i in range(300)})
    rows = spark.createDataFrame(list(enumerate(words)), "id long, word string").repartition(5)
    nodes = {}
    for row in number_trie_nodes(rows, "word", "nodes").collect():
        for depth, node in enumerate(row.nodes):
            nodes.setdefault(row.word[:depth], set()).add(node)
    assert all(len(found) == 1 for found in nodes.values())
    assert len(set.union(*nodes.values())) == len(nodes)


@pytest.mark.parametrize("errors", [None, 3])
def test_odd_rows(spark, errors):
    docs = with_clashing_columns(odd_documents(spark)).withColumn("word", F.lit("clash"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    counts = plain_counts(rows, errors)
    assert {tuple(r) for r in count_words(docs, errors).collect()} == set(counts.items())
    assert variants_of(spark, counts) == plain_variants(counts)
    assert spelling_variants(count_words(empty_documents(spark))).isEmpty()
