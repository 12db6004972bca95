"""Repeated passages against a plain search for every string of 100 bytes."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sharelens.llm import jobs, repeated_passages
from sharelens.llm.repeated_passages import anchors, anchors_of_all, remove_repeated_passages, sort_suffixes
from tests.llm.rows import documents, empty_documents, odd_documents, with_clashing_columns


def plain_removal(rows, length=100):
    """Rows must have different doc_ids."""
    seen, result = set(), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                gone[i : i + length] = b"\x01" * length
            seen.add(string)
        left = bytes(b for b, g in zip(data, gone) if not g)
        result[doc_id, left, len(data), sum(gone), len([s for s in bytes(gone).split(b"\x00") if s])] += 1
    return result


def found(docs, **settings):
    return Counter((r.doc_id, bytes(r.text), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_passages(docs, **settings).collect())


def test_documents_match_a_plain_search(spark, data_root):
    tables = str(data_root / "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    expected = Counter((d, n, r, s, hashlib.sha256(left).hexdigest()) for d, left, n, r, s in plain_removal(rows))
    assert Counter(tuple(r) for r in jobs.unrepeated_documents(spark, tables).collect()) == expected


def made_up_texts():
    """Texts glued from a few passages, with edits, periods and cut characters."""
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcdé ", k=k)) for k in (60, 99, 100, 101, 150, 400)] + ["x" * 300, "ab" * 120, "日本" * 40]
    texts = {}
    for i in range(60):
        text = "".join(rng.choice(passages)[rng.randrange(40) :] for _ in range(rng.randrange(5)))
        at = rng.randrange(len(text) + 1)
        texts[i] = text if i % 3 else text[:at] + "#" + text[at:]
    return texts


@pytest.mark.parametrize(("length", "common"), [(100, 1 << 16), (100, 2), (41, 1 << 16), (102, 0)])
def test_edited_and_periodic_texts(spark, monkeypatch, length, common):
    monkeypatch.setattr(repeated_passages, "SORTED_AT_ONCE", 16)
    monkeypatch.setattr(repeated_passages, "SCANNED_BYTES", 256)
    texts = made_up_texts()
    assert found(documents(spark, texts), length=length, common=common) == plain_removal(texts.items(), length)


def test_odd_rows(spark):
    docs = with_clashing_columns(odd_documents(spark)).withColumns({"place": F.lit("clash"), "digest": F.lit("clash")})
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    single = {row: None for row in rows if row != (None, None)}  # equal rows are one document and share its result
    expected = {row[0]: row for row in plain_removal(single)}
    result = found(docs)
    assert sum(result.values()) == len(rows)
    assert set(result) == {*expected.values(), (None, b"", 0, 0, 0)}
    assert remove_repeated_passages(empty_documents(spark)).isEmpty()


def test_sorting_recovers_from_equal_hashes(monkeypatch):
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, (200, 12), dtype=np.uint8)
    expected = sorted(map(bytes, data))
    order, shared = sort_suffixes(data)
    assert [bytes(row) for row in data[order]] == expected
    real = repeated_passages.prefix_hashes
    # Hashes that tell nothing apart, at the first attempt only.
    monkeypatch.setattr(repeated_passages, "prefix_hashes", lambda d, base: real(d, base) * np.uint64(base != repeated_passages.BASE))
    order, again = sort_suffixes(data)
    assert [bytes(row) for row in data[order]] == expected and (shared == again).all()


def test_texts_scanned_together_have_their_own_anchors(monkeypatch):
    monkeypatch.setattr(repeated_passages, "SCANNED_BYTES", 1000)
    letters = random.Random(2)
    texts = [bytes(letters.choices(b"ab ", k=size)) for size in (300, 0, 99, 100, 450, 2500, 101, 7)]
    for text, together in zip(texts, anchors_of_all(texts, 100), strict=True):
        assert all(np.array_equal(one, other) for one, other in zip(anchors(text, 100), together, strict=True))
