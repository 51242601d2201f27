"""Distributed ranking and order statistics against plain computations."""

import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from cropgap.functions import numbers, text
from cropgap.operators import ranking, stats


def test_distributed_rank_equals_window(spark, monkeypatch):
    rows = [(i % 7, random.Random(i).randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, v int, k int").repartition(13)
    monkeypatch.setattr(ranking, "SMALL_ROWS", 0)
    got = ranking.rank_rows(df, [F.col("v").desc(), "k"], by=["g"])
    want = df.withColumn("position", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("v").desc(), "k")))
    assert sorted(map(tuple, got.select("g", "v", "k", "position").collect())) == \
        sorted(map(tuple, want.select("g", "v", "k", "position").collect()))
    glob = ranking.rank_rows(df, ["v", "k"])
    assert sorted(r.position for r in glob.collect()) == list(range(1, 3001))


def test_exact_median_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(stats, "BRACKET_ROWS", 50)
    rng = np.random.default_rng(7)
    for n in (1, 2, 5, 1000, 1001):
        # Many repeated values, as arrivals have.
        vals = rng.integers(0, 40, size=n).astype(float).tolist()
        df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "x double").repartition(5)
        median, count = stats.exact_median(df, "x")
        assert count == n
        assert median == float(np.median(vals))


def test_exact_median_of_distinct_values(spark, monkeypatch):
    monkeypatch.setattr(stats, "BRACKET_ROWS", 100)
    vals = [float(v) for v in np.random.default_rng(3).normal(size=5000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(8)
    assert stats.exact_median(df, "x")[0] == float(np.median(vals))


def test_approx_median_rank_error(spark):
    vals = [float(v) for v in np.random.default_rng(5).exponential(size=20000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    v = stats.approx_median(df, "x", "m").first()["m"]
    arr = np.array(vals)
    assert v in set(vals)
    assert (arr < v).sum() <= 0.51 * len(vals) and (arr <= v).sum() >= 0.49 * len(vals)


def test_empty_median(spark):
    df = spark.createDataFrame([], "x double")
    assert stats.exact_median(df, "x") == (None, 0)


def test_numbers_are_written_like_formatted_ones(spark):
    """Plain numbers are cast to text, which must read the same; no format string is left to run for them."""
    values = [0.0, -0.0, 0.5, 1.5, 2.5, -0.4, 12.3, -4.0, 1234567.1, 99999999999.9, 1e15, 3e18, -1e20, float("inf"), float("nan"), None]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    got = rows.select(text.whole_rupees("v"), text.one_decimal("v")).collect()
    want = rows.select(F.format_string("%.0f", numbers.round_even("v", 0)), F.format_string("%.1f", F.col("v") + 0.0)).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    assert "CAST" in str(text.whole_rupees("v")) and "CAST" in str(text.one_decimal("v"))
