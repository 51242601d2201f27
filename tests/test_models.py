"""Models and explanations on observations with a planted price signal.

The observations are made up for the test: market price is 1.15 x MSP plus
200 when supply is low, plus a small hash-based noise; season plays no part.
"""

import os

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import functions as F

from cropgap import schemas
from cropgap.operators import features, models
from cropgap.plans import training
from cropgap.session import fresh_path

FAST = [models.ModelSpec("boosted_trees", "boosted_trees",
                         dict(models.LIGHT_BOOSTED, maxIter=12, maxDepth=4)),
        models.ModelSpec("random_forest", "random_forest",
                         dict(models.LIGHT_FOREST, numTrees=10, maxDepth=6)),
        models.ModelSpec("linear_regression", "linear_regression")]


@pytest.fixture(scope="module")
def planted(spark):
    ids = spark.range(2000)
    crop = F.format_string("crop%03d", (F.col("id") % 200).cast("int"))
    year = (2019 + (F.floor(F.col("id") / 200) % 5)).cast("int")
    noise = (F.pmod(F.xxhash64("id"), F.lit(1000)) - 500).cast("double") / 50.0
    obs = ids.select(
        F.lit("planted.csv").alias("file_name"), (F.floor(F.col("id") / 2) + 1).cast("int").alias("line_no"),
        F.concat(year.cast("string"), F.lit("-"), F.substring((year + 1).cast("string"), 3, 2)).alias("year"),
        crop.alias("crop"),
        F.when(F.col("id") % 3 == 0, "Cereal").otherwise("Pulse").alias("category"),
        F.when(F.col("id") % 2 == 0, "Kharif").otherwise("Rabi").alias("season"),
        (300.0 + F.pmod(F.xxhash64(F.lit("msp"), "id"), F.lit(9700))).cast("double").alias("msp"),
        (10.0 + F.pmod(F.xxhash64(F.lit("arr"), "id"), F.lit(5000))).cast("double").alias("arrival_volume"),
        (80.0 + year - 2019).cast("double").alias("diesel_price"),
        year.alias("year_int"), noise.alias("noise"))
    codes, state = features.fit_feature_state(obs)
    wide = features.encoded_observations(obs, codes, state)
    wide = wide.withColumn("market_price", F.lit(1.15) * F.col("msp")
                           + F.lit(200.0) * F.col("low_supply_flag") + F.col("noise"))
    path = fresh_path(spark, "planted")
    wide.write.parquet(path)
    wide = spark.read.parquet(path)
    prep = training.Prepared(obs=obs, wide=wide, codes=codes, state=state, path=path)
    fitted, cv, results = training.fit_settings(spark, prep, FAST, seed=42)
    return prep, fitted, cv, {r["name"]: r for r in results}


def test_models_beat_the_mean(planted):
    _, _, cv, results = planted
    for r in results.values():
        assert r["r2_test"] > 0.5
    assert results["linear_regression"]["r2_test"] > 0.999
    assert cv.count() == 15
    assert cv.groupBy("name").agg(F.sum("rows").alias("n")).select("n").distinct().count() == 1


def test_split_and_folds_survive_repartition(planted):
    prep = planted[0]
    a = prep.wide.select(*schemas.OBS_KEY, features.test_mark(42).alias("t"),
                         features.fold_number(42).alias("f"))
    b = prep.wide.repartition(17).select(*schemas.OBS_KEY, features.test_mark(42).alias("t"),
                                         features.fold_number(42).alias("f"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = a.count()
    tests = a.where("t").count()
    assert abs(tests - 0.2 * n) <= 3 * (0.16 * n) ** 0.5 + 1


def test_saved_model_scores_identically(spark, planted):
    prep, fitted, _, _ = planted
    path = fresh_path(spark, "planted-model")
    training.save_model(spark, path, fitted["boosted_trees"], prep)
    other = spark.newSession()
    loaded, codes, state = training.load_model(other, path)
    assert state == prep.state
    before = models.predict(fitted["boosted_trees"], prep.wide).select(*schemas.OBS_KEY, "predicted_market_price")
    after = models.predict(loaded, prep.wide).select(*schemas.OBS_KEY, "predicted_market_price")
    assert sorted(map(tuple, before.collect())) == sorted(map(tuple, after.collect()))
    again = features.encoded_observations(prep.obs, codes, state)
    cols = [*schemas.OBS_KEY, *schemas.FEATURES, "is_test"]
    assert sorted(map(tuple, again.select(*cols).collect())) == \
        sorted(map(tuple, prep.wide.select(*cols).collect()))


def test_cells_grow_the_trees_that_rows_grow(planted):
    """With few values a feature, cells are rows counted once, and MLlib finds the same tree."""
    rows = planted[0].wide.withColumns({
        "msp_scaled": F.round("msp_scaled", 1), "arrival_volume_scaled": F.round("arrival_volume_scaled", 1), "crop_enc": F.col("crop_enc") % 3})
    rows = rows.withColumn("market_price", 1000 * F.col("msp_scaled") ** 2 + 50 * F.col("crop_enc") + F.col("noise"))
    assembler = VectorAssembler(inputCols=schemas.FEATURES, outputCol="features")
    plain = GBTRegressor(labelCol="market_price", maxIter=1, maxDepth=6, minInstancesPerNode=7, maxBins=64, predictionCol="by_rows",
                         seed=1).fit(assembler.transform(rows))
    spec = models.ModelSpec("boosted_trees", "boosted_trees", dict(maxIter=1, maxDepth=6, minInstancesPerNode=7, seed=1))
    trainer = models.Trainer(rows)
    both = models.predict(trainer.fit([(spec, None)])["boosted_trees", None], plain.transform(assembler.transform(rows)).drop("features"))
    assert trainer._cells.count() < rows.count()
    assert both.where(F.abs(F.col("by_rows") - F.col("predicted_market_price")) > 1e-6).count() == 0


def test_least_squares_equals_mllib(planted):
    """The whole fit, and each fold's R squared without that fold's rows."""
    rows = planted[0].wide.withColumns({"diesel_price_scaled": (F.col("year_int") - 2019) ** 2, "fold": features.fold_number()})
    spec = models.ModelSpec("linear_regression", "linear_regression")
    assembler = VectorAssembler(inputCols=schemas.FEATURES, outputCol="features")
    mllib = LinearRegression(labelCol="market_price", predictionCol="plain", solver="normal")
    ready = assembler.transform(rows)
    trainer = models.Trainer(rows)
    fitted = trainer.fit([(spec, None), (spec, 2)])
    both = models.predict(fitted["linear_regression", None], mllib.fit(ready).transform(ready).drop("features"))
    assert both.where(F.abs(F.col("plain") - F.col("predicted_market_price")) > 1e-6 * F.abs("plain")).count() == 0
    held = mllib.fit(ready.where("fold <> 2")).transform(ready.where("fold = 2"))
    row = held.agg(F.count("*"), F.sum((F.col("market_price") - F.col("plain")) ** 2), F.var_pop("market_price") * F.count("*")).first()
    (name, fold, n, r2), = trainer.score_folds(fitted)
    assert (name, fold, n) == ("linear_regression", 2, row[0]) and abs(r2 - (1 - row[1] / row[2])) < 1e-9


def test_least_squares_with_collinear_features(planted):
    """Here the diesel price rises by a fixed step a year, and one feature is constant."""
    rows = planted[0].wide.withColumn("season_enc", F.lit(1))
    fitted = models.predict(models.fit(FAST[2], rows), rows)
    left = F.col("market_price") - F.col("predicted_market_price")
    for x in (F.lit(1), *map(F.col, schemas.FEATURES)):
        total, size = fitted.agg(F.sum(left * x), F.sum(F.abs(left * x))).first()
        assert abs(total) <= 1e-6 * size


def test_fold_scores_from_cells_equal_those_of_rows(planted):
    rows = planted[0].wide.withColumn("fold", features.fold_number())
    trainer = models.Trainer(rows)
    fitted = trainer.fit([(FAST[1], 3)])
    held = models.predict(fitted["random_forest", 3], rows.where("fold = 3"))
    error = F.sum((F.col("market_price") - F.col("predicted_market_price")) ** 2)
    expected = held.agg(F.count("*"), 1 - error / (F.var_pop("market_price") * F.count("*"))).first()
    (_, _, n, r2), = trainer.score_folds(fitted)
    assert n == expected[0] and abs(r2 - expected[1]) < 1e-9


def test_full_size_forest_is_the_default():
    forest = next(s for s in models.preset("standard") if s.name == "random_forest")
    assert (forest.params["numTrees"], forest.params["maxDepth"]) == (500, 10)
    parts = models._parts(forest, 1000.0)
    assert sum(p.getNumTrees() for p in parts) == 500 and len({p.getSeed() for p in parts}) == len(parts)


def test_refitting_with_the_same_seed_gives_the_same_predictions(planted):
    prep = planted[0]
    train = prep.wide.where(~F.col("is_test"))
    for spec in FAST[:2]:
        a = models.predict(models.fit(spec, train), prep.wide).select(*schemas.OBS_KEY, "predicted_market_price")
        b = models.predict(models.fit(spec, train), prep.wide).select(*schemas.OBS_KEY, "predicted_market_price")
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    lo, hi = train.agg(F.min("market_price"), F.max("market_price")).first()
    forest = models.predict(models.fit(FAST[1], train), prep.wide)
    assert forest.where((F.col("predicted_market_price") < lo - 1e-9)
                        | (F.col("predicted_market_price") > hi + 1e-9)).count() == 0


def test_fits_use_every_core(spark):
    assert models.jobs_at_once(spark.range(1)) == spark.sparkContext.defaultParallelism
