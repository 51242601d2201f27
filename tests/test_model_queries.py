"""Queries on models and labels against rows worked out by hand or from the tables that they read."""

from pyspark.sql import functions as F

from cropgap import schemas
from cropgap.operators import reports
from cropgap.plans import modeling, serving


def test_encoded_requests_cover_the_valid_ones(spark, small_dir):
    valid = serving.validate_price_requests(spark, small_dir).where("valid").select("request_id").distinct()
    encoded = serving.encode_request_labels(spark, small_dir)
    assert encoded.count() == valid.count() == encoded.join(valid, "request_id").count()


def test_first_predictions(spark, small_dir):
    head = modeling.predictions_head(spark, small_dir, 7).orderBy("position").collect()
    order = ["year", "crop", "season", "file_name", "line_no"]
    rows = sorted(modeling.score_observations(spark, small_dir).collect(), key=lambda r: tuple(r[c] for c in order))[:7]
    assert [r.position for r in head] == list(range(1, 8))
    assert [(r.year, r.crop, r.season, r.market_price) for r in head] == [(r.year, r.crop, r.season, round(r.market_price, 2)) for r in rows]


def test_settings_are_compared_alike(spark, small_dir):
    """A setting's figures don't depend on the others in the list."""
    both = {r.name: r for r in modeling.compare_model_settings(spark, small_dir).collect()}
    assert sorted(r.position for r in both.values()) == [1, 2]
    assert both["boosted_deep"].r2_train > both["boosted_shallow"].r2_train
    alone = modeling.compare_model_settings(spark, small_dir, modeling.COMPARISON_SETTINGS[:1]).first()
    assert alone.asDict() | {"position": 0} == both[alone.name].asDict() | {"position": 0}


def test_explanation_joins_importance_and_points(spark, small_dir):
    explained = {r.feature: r for r in modeling.explain_price_model(spark, small_dir).collect()}
    importance = {r.feature: r for r in modeling.permutation_importance(spark, small_dir).collect()}
    assert set(explained) == set(schemas.FEATURES)
    for f, r in explained.items():
        assert (r.importance, r.position) == (importance[f].importance, importance[f].rank)
        assert r.n_points == len(r.points) == 80


def test_catalogue_before_any_observation(spark, small_dir):
    obs = spark.createDataFrame([], schemas.OBSERVATIONS)
    diesel = spark.createDataFrame([("2021-22", 90.0)], schemas.DIESEL_PRICES)
    categories = spark.createDataFrame([("Wheat", "Cereal"), ("Maize", "Cereal")], schemas.CROP_CATEGORIES)
    found = {tuple(r) for r in reports.dimension_catalog(obs, diesel, categories).collect()}
    assert found == {("crop", "Maize", 1), ("crop", "Wheat", 2), ("category", "Cereal", 1), ("season", "Kharif", 1), ("season", "Rabi", 2),
                     ("year", "2021-22", 1)}
    some = obs.unionByName(spark.range(1).select(*[F.lit("x" if t == "string" else 1).cast(t).alias(c) for c, t in obs.dtypes]))
    assert {r.value for r in reports.dimension_catalog(some, diesel, categories).collect()} == {"x", "2021-22"}
