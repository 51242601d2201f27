"""Entry points for features, models, scoring and explanations, each taking (spark, data folder).

Queries that share a fitted model reuse the one fitted for the folder in
this session (see :mod:`cropgap.plans.training`). ``PRESET`` selects the model
settings: by default 'standard', whose forest has its full size; 'full' also
grows all 1000 boosted trees, and 'light' is for quick trials.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropgap import schemas
from cropgap.functions.numbers import price_deviation, round_even
from cropgap.operators import explain, features, models, reports, stats
from cropgap.operators.metrics import error_aggs, metric_columns
from cropgap.operators.metrics import regression_metrics as metrics_table
from cropgap.operators.metrics import stand_in_price
from cropgap.operators.ranking import rank_rows
from cropgap.plans import training
from cropgap.session import fresh_path, run_path, stable_path
from cropgap.sources import files

PRESET = os.environ.get("CROPGAP_MODEL_PRESET", "standard")
KEY = schemas.OBS_KEY
# Tables written in this session; later calls read them instead of rewriting
# files that earlier results still read.
_WRITTEN: set = set()


def _trained(spark: SparkSession, folder: str) -> training.Trained:
    return training.train(spark, folder, PRESET)


def label_code_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Codes saved with the prepared state (they are what scoring reads)."""
    return training.prepare(spark, folder).codes


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_columns(training.prepare(spark, folder).wide)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return training.prepare(spark, folder).wide.select(*KEY, "is_test")


def arrival_median(spark: SparkSession, folder: str) -> DataFrame:
    obs = training.observation_table(spark, folder)
    return stats.exact_median_frame(obs, "arrival_volume", "arrival_median")


def approx_arrival_median(spark: SparkSession, folder: str) -> DataFrame:
    obs = training.observation_table(spark, folder)
    return stats.approx_median(obs, "arrival_volume", "arrival_median_approx")


def normalize_feature_values(spark: SparkSession, folder: str) -> DataFrame:
    return features.normalize_feature_values(training.prepare(spark, folder).wide)


def _stand_in_rows(spark: SparkSession, folder: str) -> DataFrame:
    wide = training.prepare(spark, folder).wide
    return wide.withColumn("__p", stand_in_price(F.col("msp"), F.col("low_supply_flag")))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """R squared, MAE and RMSE of the fixed stand-in predictor, per year and overall."""
    return metrics_table(_stand_in_rows(spark, folder), schemas.TARGET, "__p", by="year_int")


def feature_contributions(spark: SparkSession, folder: str) -> DataFrame:
    prep = training.prepare(spark, folder)
    return explain.rounded_contributions(prep.wide, explain.stand_in_scorer(prep.state))


def sample_contributions(spark: SparkSession, folder: str) -> DataFrame:
    prep = training.prepare(spark, folder)
    return explain.sample_contributions(prep.wide, explain.stand_in_scorer(prep.state))


def contribution_points(spark: SparkSession, folder: str) -> DataFrame:
    return explain.contribution_points(sample_contributions(spark, folder))


def _stand_in_margins(spark: SparkSession, folder: str) -> DataFrame:
    return _stand_in_rows(spark, folder).withColumn(
        "predicted_margin", price_deviation("__p", "msp"))


def actual_predicted_range(spark: SparkSession, folder: str) -> DataFrame:
    rows = _stand_in_margins(spark, folder)
    return rows.agg(
        F.least(F.lit(-30.0), F.min("broker_margin_pct"), F.min("predicted_margin")).alias("lo"),
        F.greatest(F.lit(50.0), F.max("broker_margin_pct"), F.max("predicted_margin")).alias("hi"))


def flag_large_residuals(spark: SparkSession, folder: str) -> DataFrame:
    rows = _stand_in_margins(spark, folder)
    residual = round_even(F.col("broker_margin_pct") - F.col("predicted_margin"), 2)
    return rows.select(*KEY, "predicted_margin", residual.alias("residual"),
                       (F.abs(residual) > 5).alias("large_residual"))


def _predictions_of(spark: SparkSession, folder: str, name: str) -> DataFrame:
    t = _trained(spark, folder)
    out = models.predict(t.model(name), t.prepared.wide)
    return out.select(*KEY, "is_test", models.PREDICTION)


def train_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    return _predictions_of(spark, folder, "boosted_trees")


def train_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _predictions_of(spark, folder, "random_forest")


def train_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _predictions_of(spark, folder, "linear_regression")


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    cv = _trained(spark, folder).cv
    return cv.select("name", "fold", "rows", round_even("r2", 4).alias("r2"))


def train_price_models(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard; the primary model and its state are saved by the training step."""
    t = _trained(spark, folder)
    board = training.leaderboard(spark, t)
    board.write.mode("overwrite").parquet(f"{t.model_path}/leaderboard")
    training_summary(spark, folder)
    return spark.read.parquet(f"{t.model_path}/leaderboard")


# Two boosted-tree settings that differ in depth and tree count, for a tuning comparison.
COMPARISON_SETTINGS = [
    models.ModelSpec("boosted_shallow", "boosted_trees",
                     dict(models.LIGHT_BOOSTED, maxDepth=3, maxIter=20)),
    models.ModelSpec("boosted_deep", "boosted_trees",
                     dict(models.LIGHT_BOOSTED, maxDepth=7, maxIter=10)),
]


def compare_model_settings(spark: SparkSession, folder: str,
                           settings: list | None = None) -> DataFrame:
    prep = training.prepare(spark, folder)
    _, _, results = training.fit_settings(spark, prep, settings or COMPARISON_SETTINGS,
                                          prep.state.seed)
    return models.rank_leaderboard(models.leaderboard_frame(spark, results))


SUMMARY_SCHEMA = (
    "r2_train double, r2_test double, mae_train double, mae_test double, rmse_test double, "
    "cv_r2_mean double, cv_r2_std double, train_samples bigint, test_samples bigint, "
    "total_samples bigint, target string, model_params struct<n_trees:int,learning_rate:double,"
    "max_depth:int,min_rows_per_leaf:int,row_sample:double,feature_sample:double,seed:int>")


def training_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _trained(spark, folder)
    r = next(x for x in t.results if x["name"] == models.PRIMARY)
    p = next(s.params for s in t.specs if s.name == models.PRIMARY)
    params = (p["maxIter"], p["stepSize"], p["maxDepth"], p["minInstancesPerNode"], p["subsamplingRate"],
              float(p["featureSubsetStrategy"]), p["seed"])
    row = (r["r2_train"], r["r2_test"], r["mae_train"], r["mae_test"], r["rmse_test"],
           r["cv_r2"], r["cv_std"],
           r["train_rows"], r["test_rows"], r["train_rows"] + r["test_rows"], schemas.TARGET,
           params)
    out = spark.createDataFrame([row], SUMMARY_SCHEMA)
    out = out.select(*[round_even(c, 2 if c.startswith(("mae", "rmse")) else 4).alias(c)
                        if c.startswith(("r2", "mae", "rmse", "cv")) else F.col(c)
                        for c in out.columns])
    out.write.mode("overwrite").parquet(f"{t.model_path}/summary")
    return spark.read.schema(out.schema).parquet(f"{t.model_path}/summary")


def model_save_load(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the fitted primary model and of its saved copy loaded in a new session."""
    t = _trained(spark, folder)
    path = fresh_path(spark, "saved-model")
    training.save_model(spark, path, t.primary_model, t.prepared)
    other = spark.newSession()
    loaded, codes, state = training.load_model(other, path)
    rows = other.read.parquet(f"{t.prepared.path}/encoded")
    before = models.predict(t.primary_model, t.prepared.wide) \
        .select(*KEY, F.col(models.PREDICTION).alias("predicted_before"))
    after = models.predict(loaded, rows).select(*KEY, F.col(models.PREDICTION)
                                                 .alias("predicted_after"))
    after_path = fresh_path(spark, "saved-model-scores")
    after.write.parquet(after_path)
    after = spark.read.parquet(after_path)
    return (before.join(after, KEY, "full_outer")
            .select(*KEY, "predicted_before", "predicted_after",
                    F.coalesce(F.col("predicted_before") == F.col("predicted_after"),
                               F.lit(False)).alias("same")))


def tree_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    t = _trained(spark, folder)
    return explain.tree_feature_importance(spark, t.primary_model)


def score_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The scored table, written once per session under the work folder and read back."""
    t = _trained(spark, folder)
    path = stable_path(spark, "scored", os.path.basename(t.model_path))
    if path not in _WRITTEN:
        training.scored_observations(t).write.mode("overwrite").parquet(path)
        _WRITTEN.add(path)
    return spark.read.schema(schemas.SCORED).parquet(path)


def export_predictions_csv(spark: SparkSession, folder: str) -> DataFrame:
    scored = score_observations(spark, folder)
    path = fresh_path(spark, "predictions-csv")
    files.write_csv(scored, path)
    return files.read_csv(spark, path, schemas.SCORED)


def predictions_head(spark: SparkSession, folder: str, n: int = 120) -> DataFrame:
    """The first ``n`` scored rows in (year, crop, season, file_name, line_no) order.

    A top-n (``TakeOrderedAndProject``), so only ``n`` rows per task move.
    """
    scored = score_observations(spark, folder)
    head = scored.orderBy("year", "crop", "season", "file_name", "line_no").limit(n)
    w = Window.orderBy("year", "crop", "season", "file_name", "line_no")
    return head.select(
        F.row_number().over(w).cast("int").alias("position"), "crop", "season", "category", "year",
        *[round_even(c, 2).alias(c) for c in ["broker_margin_pct", "predicted_margin", "residual",
                                             "market_price", "predicted_market_price", "msp"]])


def permutation_importance(spark: SparkSession, folder: str, repeats: int = 30,
                           fraction: float = 1.0) -> DataFrame:
    """Permutation importance of the primary model, written once per session and reused."""
    t = _trained(spark, folder)
    path = f"{t.model_path}/importance-{repeats}-{fraction}"
    if path not in _WRITTEN:
        rows, scorer = ((t.prepared.wide, explain.boosted_scorer(t.primary_model)) if fraction < 1.0
                        else explain.binned_input(t.prepared.wide, t.primary_model))
        imp = explain.permutation_importance(rows, scorer, repeats=repeats, seed=42, fraction=fraction,
                                             trees=t.primary_model.stages[-1] if fraction >= 1.0 else None)
        imp.write.mode("overwrite").parquet(path)
        _WRITTEN.add(path)
    return spark.read.parquet(path)


def sampled_permutation_importance(spark: SparkSession, folder: str) -> DataFrame:
    return permutation_importance(spark, folder, repeats=5, fraction=0.1)


def top_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return explain.top_drivers(permutation_importance(spark, folder))


def explain_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Importance (the written permutation importance) and sampled contribution points.

    Writes the contribution report and the combined explanation next to the model.
    """
    t = _trained(spark, folder)
    imp = permutation_importance(spark, folder)
    points = explain.contribution_points(explain.sample_contributions(
        t.prepared.wide, explain.model_scorer(t.primary_model)))
    points.write.mode("overwrite").parquet(f"{t.model_path}/contributions")
    points = spark.read.parquet(f"{t.model_path}/contributions")
    report = training.explanation_report(imp, points)
    path = f"{t.model_path}/explanation"
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def backtest_latest_year(spark: SparkSession, folder: str) -> DataFrame:
    """How well each model, fitted on all earlier years, predicts the latest year's prices.

    The predictions are written to the work folder and measured from there.
    """
    obs = features.usable(training.observation_table(spark, folder))
    years = [r[0] for r in obs.select("year_int").distinct().orderBy(F.desc("year_int")).limit(2).collect()]
    if len(years) < 2:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    last = F.col("year_int") == years[0]
    codes, state = features.fit_feature_state(obs.where(~last), split=False)
    rows = features.apply_state(features.encode_labels(obs, codes, unseen_code=0), state)
    path = run_path(spark, folder, "backtest", PRESET)
    rows.write.mode("overwrite").parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    early, late = rows.where(~last), rows.where(last)
    for (name, _), model in models.Trainer(early).fit([(s, None) for s in models.preset(PRESET)]).items():
        predicted = models.predict(model, late)
        predicted.select(*KEY, schemas.TARGET, models.PREDICTION).write.mode("overwrite").parquet(f"{path}/predictions/name={name}")
    measured = (spark.read.parquet(f"{path}/predictions").groupBy("name")
                .agg(*error_aggs(schemas.TARGET, models.PREDICTION))
                .select("name", F.lit(years[0]).cast("int").alias("test_year"), F.lit(early.count()).cast("long").alias("train_rows"),
                        F.col("rows").alias("test_rows"), *metric_columns()))
    return rank_rows(measured, [F.col("r2").desc(), F.col("name")])


BACKTEST_SCHEMA = ("name string, test_year int, train_rows long, test_rows long, r2 double, mae double, "
                   "rmse double, position int")


def overview_document(spark: SparkSession, folder: str) -> DataFrame:
    """The overview page's document, written as one JSON record and read back."""
    obs = training.observation_table(spark, folder)
    drivers = (spark.createDataFrame([], "k int, rank int, feature string") if features.usable(obs).isEmpty()
               else top_drivers(spark, folder))
    doc = reports.overview_document(reports.overview_kpis(obs), drivers, reports.year_trend(obs),
                                    reports.category_breakdown(reports.crop_analysis(obs)))
    path = run_path(spark, folder, "overview_document")
    files.write_json_lines(doc, path)
    return files.read_json_lines(spark, path, doc.schema)
