"""Runs of repeated words against a search that tries every period, on rows made up for the tests."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cropgap.llm.repeats import collapse_repeats, find_runs


def plain_runs(words):
    """Every maximal stretch for every period, smallest period first."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        start = 0
        while start < n - q:
            end = start
            while end < n - q and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q) and end > start:
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, length, q) for (s, length), q in found.items())


@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 9)), max_size=9))
@settings(max_examples=600, deadline=None)
def test_runs_equal_the_plain_ones(parts):
    words = [w for part, times in parts for w in part * times]
    assert find_runs(np.array(words, np.int32)) == plain_runs(words)


@pytest.mark.parametrize("n", [200_000])
def test_long_texts_take_moderate_time(n):
    assert find_runs(np.zeros(n, np.int32)) == [(0, n, 1)]
    assert find_runs(np.r_[0, np.tile([1, 2, 1, 3], n // 4), 0]) == [(1, n, 4)]


def test_collapsed_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "a b c"), (5, "no no no no no no"), (6, "no no no no no"),
            (7, "x  go on\ngo on go on\tgo on go y"), (7, "x  go on\ngo on go on\tgo on go y"), (None, "é é é é é é 東 京"),
            (8, "la di da " * 1000 + "end"), (9, " ".join(map(str, range(3000))))]
    docs = spark.createDataFrame([(*r, "clash", 3) for r in rows], "doc_id long, text string, runs string, extra int").repartition(3)
    found = collapse_repeats(docs).collect()
    assert len(found) == len(rows) and {r.extra for r in found} == {3}
    by_id = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in found}
    assert by_id == {
        1: (0, [], ""), 2: (0, [], ""), 3: (0, [], ""), 4: (3, [], "a b c"), 5: (6, [(0, 6, 1)], "no"), 6: (5, [], "no no no no no"),
        7: (11, [(1, 9, 2)], "x go on y"), None: (8, [(0, 6, 1)], "é 東 京"), 8: (3001, [(0, 3000, 3)], "la di da end"),
        9: (3000, [], " ".join(map(str, range(3000))))}
    assert collapse_repeats(docs.where("false")).count() == 0


def test_runs_of_whole_documents(spark, small_dir):
    """Documents with lines repeated for the test, against the plain search."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").selectExpr(
        "doc_id", "case when doc_id % 3 = 0 then concat(text, repeat(concat(' ', substr(text, 20, 90)), 5), text) else text end as text")
    for r in collapse_repeats(docs).collect():
        words = r.text.split()
        if len(words) < 1500:
            assert [tuple(x) for x in r.runs] == plain_runs(words), r.doc_id
