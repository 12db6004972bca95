"""count_later against a brute-force count, with a hot key spread over many tasks."""

from __future__ import annotations

import random

from sharelens.operators.freshness import count_later


def _brute(events, questions):
    out = {}
    for key, at, q in questions:
        if key is None or at is None:
            continue
        out[q] = sum(1 for k, t in events if k == key and t is not None and t > at)
    return out


def test_count_later_matches_brute_force(spark):
    rng = random.Random(7)
    keys = ["hot"] * 30 + ["a", "b", "c", None]
    events = [(rng.choice(keys), rng.choice([None, *range(50)])) for _ in range(600)]
    # questions at the same times as events (ties must not count), unknown keys and nulls
    questions = [(rng.choice([*keys, "never"]), rng.choice([None, *range(-2, 52)]), q) for q in range(300)]
    questions.append(("hot", 2**40, 10_000))  # after every event
    ev = spark.createDataFrame(events, "key string, at long").repartition(5)
    qs = spark.createDataFrame(questions, "key string, at long, q long").repartition(3)
    got = {r.q: r.later for r in count_later(ev, qs, ["q"]).collect()}
    assert got == _brute(events, questions)


def test_count_later_keeps_large_integer_payload(spark):
    # integral payload values beyond 2**53 must come back exactly
    big = 2**62 + 1
    ev = spark.createDataFrame([("k", 5), ("k", 9)], "key string, at long")
    qs = spark.createDataFrame([("k", 4, big), ("k", 9, -big)], "key string, at long, q long")
    got = {r.q: r.later for r in count_later(ev, qs, ["q"]).collect()}
    assert got == {big: 2, -big: 0}
