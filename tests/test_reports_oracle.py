"""Ingest and summary reports against their reference SQL, on the small and the odd tables."""

import pytest
from pyspark.sql import functions as F
from oracle import data_dir

from cropgap.operators import reports
from cropgap.plans import  summary


def test_reports_do_not_depend_on_partitioning(spark):
    from cropgap.plans.training import observation_table

    obs = observation_table(spark, data_dir("sf0.001"))
    shuffled = obs.repartition(11, "crop").sortWithinPartitions("msp")
    for build in (reports.crop_analysis, reports.overview_kpis, reports.heatmap_cells,
                  reports.msp_by_crop_year, reports.load_profile):
        a = sorted(map(repr, build(obs).collect()))
        b = sorted(map(repr, build(shuffled).collect()))
        assert a == b, build.__name__


def test_year_trend_wide_matches_long_table(spark, tmp_path):
    folder = data_dir("sf0.001")
    long = {(r.year, r.category or "Unknown"): r.avg_margin
            for r in summary.year_trend(spark, folder).collect()}
    summary.year_trend_wide(spark, folder).write.parquet(str(tmp_path / "wide"))
    wide = {(r.year, c.category): c.avg_margin
            for r in spark.read.parquet(str(tmp_path / "wide")).collect() for c in r.categories}
    assert wide.keys() == long.keys()
    assert all(abs(v - long[k]) <= 0.05 + 1e-9 for k, v in wide.items())


def test_margin_trend_joins_labels_of_a_year_and_skips_gaps(spark):
    rows = [("a", 2020, 1.0), ("a", 2021, 2.0), ("a", 2021, 4.0), ("a", 2023, 9.0)]
    obs = spark.createDataFrame(rows, "crop string, year_int int, broker_margin_pct double")
    got = [(r.year_int, r.avg_margin, r.change)
           for r in reports.margin_trend_by_crop(obs).orderBy("year_int").collect()]
    assert got == [(2020, 1.0, None), (2021, 3.0, 2.0), (2023, 9.0, None)]


def test_huge_finite_values_pass_through(spark):
    from cropgap.functions.numbers import exact_mean
    from cropgap.functions.text import price_note

    df = spark.createDataFrame([(1e40, 1e40), (5.0, 5.0)], "p double, m double")
    assert df.agg(exact_mean("p", 2).alias("v")).first().v == 5e39
    notes = [r.n for r in df.select(price_note("p", "m", F.lit(0.0)).alias("n")).collect()]
    assert notes[1].startswith("Price Rs 5 per quintal") and len(notes[0]) > 100


def test_every_listed_line_is_observed_or_rejected(spark):
    from cropgap.operators import ingest as ingest_ops
    from cropgap.sources.tables import report_inputs

    folder = data_dir("odd")
    inp = report_inputs(spark, folder)
    listed = ingest_ops.listed_lines(inp.lines, inp.manifest).select("file_name", "line_no")
    observed = summary.observations(spark, folder).select("file_name", "line_no").distinct()
    rejected = summary.reject_report_lines(spark, folder).select("file_name", "line_no")
    assert observed.join(rejected, ["file_name", "line_no"]).count() == 0
    assert observed.count() + rejected.count() == listed.count()
