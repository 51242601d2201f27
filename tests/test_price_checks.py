"""Support price checks, the overview document, the scored explorer, backtests and request drift."""

from pyspark.sql import functions as F

from cropgap.operators import reports
from cropgap.plans import modeling, serving, summary


def test_usual_price_is_the_lowest_of_the_most_frequent(spark):
    lines = [("f", 1, "a", 2021, 100.0), ("f", 1, "a", 2021, 100.0), ("f", 2, "a", 2021, 1000.0),
             ("g", 1, "a", None, 7.0), ("g", 2, "b", 2021, 5.0)]
    obs = spark.createDataFrame(lines, "file_name string, line_no int, crop string, year_int int, msp double")
    assert [tuple(r) for r in reports.conflicting_support_prices(obs).collect()] == [("f", 2, "a", 2021, 1000.0, 100.0, 2, 1)]


def test_nested_support_prices_flatten_to_the_table(spark, odd_dir):
    flat = summary.support_prices_by_crop(spark, odd_dir).select("crop", F.inline("prices"))
    table = summary.msp_by_crop_year(spark, odd_dir)
    assert sorted(map(repr, flat.collect())) == sorted(map(repr, table.collect()))


def test_overview_document_holds_the_reports(spark, small_dir):
    doc = modeling.overview_document(spark, small_dir).collect()
    kpis = summary.overview_kpis(spark, small_dir).first()
    assert len(doc) == 1 and tuple(doc[0])[:9] == tuple(kpis)
    drivers = {r["rank"]: r.feature for r in modeling.top_drivers(spark, small_dir).where("k = 2").collect()}
    assert (doc[0].top_driver_1, doc[0].top_driver_2) == (drivers[1], drivers[2])
    trend = [tuple(r) for r in summary.year_trend(spark, small_dir).collect()]
    assert [tuple(r) for r in doc[0].year_trend] == sorted(trend, key=lambda r: (r[0], r[1] is None, r[1] or ""))
    ranked = summary.category_breakdown(spark, small_dir).orderBy("position").collect()
    assert [tuple(r) for r in doc[0].category_breakdown] == [(r.category, r.avg_margin) for r in ranked]


def test_backtest_measures_the_latest_year(spark, small_dir):
    rows = modeling.backtest_latest_year(spark, small_dir).collect()
    years = modeling.build_feature_table(spark, small_dir).groupBy("year_int").count().orderBy("year_int").collect()
    assert sorted(r.position for r in rows) == [1, 2, 3]
    assert {(r.test_year, r.train_rows, r.test_rows) for r in rows} == {
        (years[-1].year_int, sum(r["count"] for r in years[:-1]), years[-1]["count"])}


def test_request_checks_cover_valid_requests(spark, small_dir):
    checked = serving.check_request_predictions(spark, small_dir)
    valid = serving.validate_price_requests(spark, small_dir).where("valid")
    assert checked.count() == checked.join(valid, "request_id", "left_semi").distinct().count() > 0
