"""Candidates as bitmaps expand to the pairs they stand for."""

from __future__ import annotations

from sharelens import jobs
from sharelens.operators import candidate_bits
from sharelens.operators.ids import dense_ids
from tests.conftest import rows_of


def expanded(rows, numbers):
    urls = {row.iid: row.url for row in numbers.collect()}
    pairs = []
    for row in rows.collect():
        assert len(row.bits) == 4096
        bits = [n for n in range(32_768) if row.bits[n // 8] >> (n % 8) & 1]
        assert len(bits) == row.candidates > 0
        pairs += [(row.user_id, urls[32_768 * row.block + n]) for n in bits]
    return sorted(pairs)


def test_bits_expand_to_the_unseen_pairs(spark, data_root):
    tables = str(data_root / "sf0.001")
    numbers = dense_ids(jobs.distinct_urls(spark, tables), "url", "iid")
    assert expanded(jobs.compact_candidates(spark, tables), numbers) == rows_of(jobs.unseen_candidates(spark, tables))


def test_links_of_several_blocks(spark):
    urls = [f"{n:06d}" for n in range(32_768 + 3)]
    shared = {"first block": urls[:32_768], "second block": urls[32_768:], "ends": [urls[0], urls[32_767], urls[-1]], "all": urls}
    seen = spark.createDataFrame([(user, url) for user, them in shared.items() for url in them], "user_id string, url string")
    numbers = spark.createDataFrame(list(zip(urls, range(len(urls)))), "url string, iid int")
    expected = sorted((user, url) for user, them in shared.items() for url in set(urls) - set(them))
    assert expanded(candidate_bits.compact_candidates(seen, numbers), numbers) == expected
    assert candidate_bits.compact_candidates(seen.limit(0), numbers.limit(0)).isEmpty()


def test_bits_are_neither_sorted_nor_shuffled(spark):
    seen = spark.createDataFrame([("u", "a"), ("v", "b")], "user_id string, url string")
    numbers = spark.createDataFrame([("a", 0), ("b", 1)], "url string, iid int")
    rows = candidate_bits.compact_candidates(seen, numbers)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.startswith("MapInArrow") and "bitmap" not in plan
    assert sorted(map(tuple, rows.collect())) == [("u", 0, 1, b"\x02" + bytes(4095)), ("v", 0, 1, b"\x01" + bytes(4095))]
