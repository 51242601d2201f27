"""Source mixing against a plain scheduler and its promised distance from the weights."""

from fractions import Fraction
from math import ceil, floor

import numpy as np
from pyspark.sql import functions as F

from cropgap.llm import mixing


def _plain_order(blocks, weights):
    """Earliest deadline first with exact fractions, looking at every source for each slot."""
    def place(t):
        return sum(min(w * t, n) for w, n in zip(weights, blocks))

    given, order = [0] * len(blocks), []
    for slot in range(sum(blocks)):
        open_ = [(ceil(place(Fraction(g + 1, w))), s) for s, (g, n, w) in enumerate(zip(given, blocks, weights))
                 if g < n and floor(place(Fraction(g, w))) <= slot]
        s = min(open_)[1]
        order.append((s, given[s]))
        given[s] += 1
    return order


def _filled(blocks, weights, step):
    parts = list(mixing.fill_slots(np.array(blocks), np.array(weights, float), step))
    return [(int(s), int(b)) for sources, numbers, _ in parts for s, b in zip(sources, numbers)]


def test_slots_equal_those_of_a_plain_scheduler():
    rng = np.random.default_rng(5)
    for case in range(40):
        many = int(rng.integers(1, 9))
        blocks, weights = rng.integers(1, 30, many).tolist(), rng.integers(1, 20, many).tolist()
        for step in (7, 1000):
            assert _filled(blocks, weights, step) == _plain_order(blocks, weights), (blocks, weights)


def test_every_source_stays_within_a_block_at_any_size():
    weights = np.array([1 / 3] + [2 / 3 / 64] * 64)
    blocks = np.ceil(weights * 60_000).astype(int)
    order = np.array([s for s, _ in _filled(blocks, weights, 4096)])
    slots = np.arange(1, 50_001)
    for s in (0, 1, 64):
        assert np.abs(np.cumsum(order[:50_000] == s) - slots * weights[s]).max() < 1


def test_more_blocks_than_documents_of_most_sources(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 30_000, "a").otherwise("b").alias("source"))
    mixed = mixing.mix_sources(docs, {"a": 3, "b": 1}, block_rows=2)
    rows = mixing.in_mixed_order(mixed).toPandas()
    assert sorted(rows.doc_id) == list(range(40_000))
    assert (rows.groupby("slot").size() == 2).all() and rows.slot.max() == 19_999
    off = np.cumsum(rows.source == "a") - np.arange(1, 40_001) * 0.75
    assert np.abs(off).max() < 2


def test_repeated_and_missing_ids_stay_in_the_mix(spark):
    docs = spark.createDataFrame([(i % 5 if i % 3 else None, None if i % 2 else "s", i) for i in range(60)],
                                 "doc_id long, source string, bucket int")
    rows = mixing.mix_sources(docs, {"s": 0}, block_rows=2).collect()
    assert sorted(r.bucket for r in rows) == list(range(60))
    assert max(r.slot for r in rows if r.source is None) < min(r.slot for r in rows if r.source == "s")
