"""Aligned tokens against both tokenizers run on whole texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from sharelens.llm import jobs, token_alignment
from tests.llm.rows import documents, empty_documents, odd_documents, with_clashing_columns

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def letters_to_bytes():
    """The byte of each letter, found by decoding: single bytes that are no text decode to U+FFFD."""
    from itertools import count

    table, extra = {}, count(256)
    for byte in range(256):
        printable = 33 <= byte <= 126 or 161 <= byte <= 172 or 174 <= byte
        table[chr(byte) if printable else chr(next(extra))] = byte
    assert all(ByteLevel().decode([c]) == chr(b) for c, b in table.items() if b < 128)
    return table


def plain_alignment(rows):
    first, second, table = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1]), letters_to_bytes()
    first.encode_special_tokens = True
    per_doc = []
    for _, text in rows:
        groups = []
        if text:
            found = first.encode(" " + text, add_special_tokens=False)
            a = [(i, bytes(table[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
            b = []
            for i in second.encode(text):
                piece = second.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                by_end = []
                for tokens in (a, b):
                    at, ends = 0, {}
                    for i, t in tokens:
                        at += len(t)
                        ends[at] = i
                    by_end.append(ends)
                group = ([], [])
                for end in sorted({*by_end[0], *by_end[1]}):
                    for side, ends in zip(group, by_end):
                        if end in ends:
                            side.append(ends[end])
                    if end in by_end[0] and end in by_end[1]:
                        groups.append(group)
                        group = ([], [])
        per_doc.append(groups)
    docs_of = Counter()
    for groups in per_doc:
        docs_of.update({(a, b) for g in groups for a in g[0] for b in g[1]})
    highest = defaultdict(int)
    for (a, _), n in docs_of.items():
        highest[a] = max(highest[a], n)
    result = []
    for (doc_id, _), groups in zip(rows, per_doc):
        links = [(a, b) for g in groups for a in g[0] for b in g[1]]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        result.append((
            doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
            sum(docs_of[link] == highest[link[0]] for link in links), sum(docs_of[link] for link in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return Counter(result)


def test_documents_match_whole_texts(spark, data_root):
    tables = str(data_root / "sf0.001")
    rows = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    assert Counter(tuple(r) for r in jobs.aligned_tokens(spark, tables).collect()) == plain_alignment(rows)


def test_odd_texts_in_many_runs(spark, monkeypatch):
    texts = [
        "<|endoftext|> <s> x</s><unk> <0x41>", "  two  spaces ", "a\n \n  b\t\tc \r\n", "U+2581 is ▁ here", "x　y\xa0  z\x85", "\x1c!\x1c a\x00b",
        "日本語 テスト 😀👩‍👩‍👧", "don't DON'T 's 12345,678.90 ---- ====", "é ﬁ Ⅳ", " ", "\n", "unbroken" * 5000, "​﻿ x",
    ]
    docs = with_clashing_columns(odd_documents(spark).union(documents(spark, list(enumerate(texts, 100))))).withColumn("run", F.lit("clash"))
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    monkeypatch.setattr(token_alignment, "RUN_LINKS", 20)
    for parts in (1, 7):
        found = token_alignment.align_tokens(docs, *PATHS, parts=parts)
        assert Counter(tuple(r) for r in found.collect()) == plain_alignment(rows)


def test_carriage_returns(spark):
    texts = ["one;\r\ntwo {\r\n\r\n  three }\r\n", "\r", "a\r", "\r\n b\rc", "x \r y\r\r\rz", "old\rMac\rlines;\r\r", "\r\r\n \r"]
    rows = list(enumerate(texts))
    expected = plain_alignment(rows)
    assert all(n_a > 0 for _, n_a, *_ in expected)
    assert Counter(tuple(r) for r in token_alignment.align_tokens(documents(spark, rows), *PATHS).collect()) == expected


def test_empty_table(spark):
    assert token_alignment.align_tokens(empty_documents(spark), *PATHS).isEmpty()
