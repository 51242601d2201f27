"""A small dirty report with answers worked out by hand.

The report below is made up for the test: a title line, a season sub-header,
a header row, padded and comma-grouped numbers, missing markers, junk and a
crop without a support price.
"""

import pytest
from pyspark.sql import functions as F

from cropgap import schemas
from cropgap.operators import features, ingest, reports
from cropgap.sources.tables import ReportInputs

LINES = [
    (1, "Seasonal price and arrival report", None, None, None, None, None, None),
    (2, None, None, None, "Kharif", None, "Rabi", None),
    (3, "Group", "Commodity", "MSP", "Price", "Arrival", "Price", "Arrival"),
    (4, "Cereals", " Wheat ", "2,000", "-", "-", "2,500", "400"),
    (5, "Cereals", "Maize", "2000", "1800", "100", "2200", "300"),
    (6, "Oil Seeds", "Sesame(White,Black)", "8000", "12000", "1,000", "9000", "nan"),
    (7, "Fibre Crops", "Cotton", "6000", "6000", "200", "6100", "0"),
    (8, "Others", "Copra", "10000", "10500", "50", "12d", "10"),
    (9, "Pulses", "Lentil", "-", "7000", "10", "7100", "20"),
    (10, "Pulses", None, "5000", "5100", "10", "-", "-"),
]


@pytest.fixture(scope="module")
def inputs(spark):
    lines = spark.createDataFrame(
        [("r.csv", n, c, crop, msp, kp, ka, rp, ra) for n, c, crop, msp, kp, ka, rp, ra in LINES],
        schemas.REPORT_LINES)
    # The same file delivered twice, and a file that the manifest does not list.
    lines = lines.unionByName(lines).unionByName(
        lines.withColumn("file_name", F.lit("unlisted.csv")))
    manifest = spark.createDataFrame([("r.csv", "2021-22", None), ("gone.csv", "2022-23", None)],
                                     schemas.REPORT_MANIFEST)
    cats = spark.createDataFrame([("Wheat", "Cereal"), ("Maize", "Cereal"), ("Cotton", "Cash"),
                                  ("Sesame(White,Black)", "Oil Seed")], schemas.CROP_CATEGORIES)
    diesel = spark.createDataFrame([("2021-22", 90.0)], schemas.DIESEL_PRICES)
    return ReportInputs(lines, manifest, cats, diesel)


def test_six_observations(inputs):
    obs = ingest.observations(inputs)
    got = sorted((r.crop, r.category, r.season, r.msp, r.market_price, r.arrival_volume,
                  r.broker_margin_pct) for r in obs.collect())
    assert got == [
        ("Copra", "Others", "Kharif", 10000.0, 10500.0, 50.0, 5.0),
        ("Cotton", "Cash", "Kharif", 6000.0, 6000.0, 200.0, 0.0),
        ("Maize", "Cereal", "Kharif", 2000.0, 1800.0, 100.0, -10.0),
        ("Maize", "Cereal", "Rabi", 2000.0, 2200.0, 300.0, 10.0),
        ("Sesame(White,Black)", "Oil Seed", "Kharif", 8000.0, 12000.0, 1000.0, 50.0),
        ("Wheat", "Cereal", "Rabi", 2000.0, 2500.0, 400.0, 25.0),
    ]
    assert {r.diesel_price for r in obs.collect()} == {90.0}
    assert {r.year_int for r in obs.collect()} == {2021}


def test_rejections_and_missing_files(inputs):
    rej = {r.line_no: r.reason for r in ingest.reject_report_lines(inputs).collect()}
    assert rej == {1: "no_crop", 2: "no_crop", 3: "header", 9: "no_msp", 10: "no_crop"}
    miss = {r.file_name: (r.problem, r.year, r.lines)
            for r in ingest.missing_report_files(inputs.lines, inputs.manifest).collect()}
    assert miss == {"gone.csv": ("missing", "2022-23", 0), "unlisted.csv": ("unlisted", None, 10)}


def test_headline_and_category_figures(inputs):
    obs = ingest.observations(inputs)
    k = reports.overview_kpis(obs).first()
    assert (k.total_records, k.total_crops, k.avg_broker_margin, k.pct_above_msp) == \
        (6, 5, 13.33, 66.7)
    assert (k.highest_margin_crop, k.lowest_margin_crop) == ("Sesame(White,Black)", "Maize")
    cats = {r.category: r.avg_margin
            for r in reports.category_breakdown(reports.crop_analysis(obs)).collect()}
    assert cats["Cereal"] == 12.5


def test_heatmap_cells_and_median(inputs):
    obs = ingest.observations(inputs)
    cells = reports.heatmap_cells(obs).collect()
    assert len(cells) == 10
    assert sum(1 for c in cells if c.filled) == 4
    assert sum(1 for c in cells if c.margin == 0 and not c.filled) == 1
    from cropgap.operators.stats import exact_median
    assert exact_median(obs, "arrival_volume") == (250.0, 6)


def test_constant_diesel_scales_to_zero(inputs):
    obs = ingest.observations(inputs)
    codes, state = features.fit_feature_state(obs)
    wide = features.encoded_observations(obs, codes, state)
    assert {r.diesel_price_scaled for r in wide.collect()} == {0.0}
    crop_codes = {r.label: r.code for r in codes.where("dimension = 'crop'").collect()}
    assert crop_codes == {"Copra": 0, "Cotton": 1, "Maize": 2, "Sesame(White,Black)": 3,
                          "Wheat": 4}


def test_duplicate_lookup_keys_stop_ingest(spark, inputs):
    from cropgap.operators.lookups import DuplicateLookupKeys
    doubled = ReportInputs(inputs.lines, inputs.manifest,
                           inputs.categories.unionByName(inputs.categories), inputs.diesel)
    with pytest.raises(DuplicateLookupKeys):
        ingest.observations(doubled)


def test_missing_file_count(inputs):
    assert ingest.count_missing_files(inputs.lines, inputs.manifest) == 1


def test_empty_observations_give_a_total_row(spark, inputs):
    obs = ingest.observations(inputs).limit(0)
    rows = reports.load_profile(obs).collect()
    assert [(r.year, r.records, r.crops, r.min_margin) for r in rows] == [(None, 0, 0, None)]
    k = reports.overview_kpis(obs).first()
    assert (k.total_records, k.total_crops, k.years_covered, k.pct_above_msp) == (0, 0, [], None)


def test_empty_heatmap(spark, inputs):
    obs = ingest.observations(inputs).limit(0)
    m = reports.heatmap_matrix(reports.crop_season_heatmap(obs)).collect()
    assert [(r.crops, r.seasons, r["values"]) for r in m] == [([], ["Kharif", "Rabi"], [])]
    assert reports.heatmap_extremes(reports.heatmap_cells(obs)).count() == 0
