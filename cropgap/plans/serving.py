"""Entry points for request scoring and the explorer, each taking (spark, data folder).

Scoring reads the saved primary model and its fitted state, as a separate
serving job would; invalid requests are written to a quarantine table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropgap.functions.numbers import price_deviation
from cropgap.operators import crop_search, explorer, features, forecast, models, reports
from cropgap.operators import requests as req
from cropgap.operators.lookups import join_lookup
from cropgap.plans import modeling, training
from cropgap.session import run_path
from cropgap.sources.tables import read_table, report_inputs

log = logging.getLogger(__name__)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_requests")


def validate_price_requests(spark: SparkSession, folder: str) -> DataFrame:
    checked = req.validate(_requests(spark, folder))
    quarantine(spark, folder, checked, "price_requests")
    return checked.select("request_id", "valid", "errors")


def quarantine(spark: SparkSession, folder: str, checked: DataFrame, name: str) -> str:
    """Write the invalid requests with their faults; reruns replace the table."""
    path = run_path(spark, folder, "quarantine", name)
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(path)
    return path


def _saved_state(spark: SparkSession, folder: str):
    return training.load_model(spark, training.saved_model(spark, folder, modeling.PRESET))


def encode_request_labels(spark: SparkSession, folder: str) -> DataFrame:
    prep = training.prepare(spark, folder)
    valid = req.validate(_requests(spark, folder)).where("valid")
    return req.encode(valid, prep.codes, prep.state).select(
        "request_id", "crop_enc", "category_enc", "season_enc", "unseen_label", "year_int",
        "low_supply_active")


def _score_table(spark: SparkSession, folder: str, requests: DataFrame, name: str) -> DataFrame:
    model, codes, state = _saved_state(spark, folder)
    checked = req.validate(requests)
    quarantine(spark, folder, checked, name)
    scored = req.score(checked.where("valid"), model, codes, state)
    path = run_path(spark, folder, "scored_requests", name)
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def score_price_requests(spark: SparkSession, folder: str) -> DataFrame:
    return _score_table(spark, folder, _requests(spark, folder), "price_requests")


def forecast_next_year_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Each crop's and season's predicted price and margin for the year after the latest, written and read back.

    The inputs are scored as requests with these values would be.
    """
    model, codes, state = _saved_state(spark, folder)
    prep = training.prepare(spark, folder)
    rows = forecast.coming_year(prep.wide, prep.obs, read_table(spark, folder, "diesel_prices"))
    asked = rows.withColumns({c: F.col(c).cast("string") for c in req.NUMERIC}).withColumnRenamed("year_int", "year")
    predicted = req.predict_requests(asked.withColumn("year", F.col("year").cast("string")), model, codes, state)
    price = F.col(models.PREDICTION)
    path = run_path(spark, folder, "forecast")
    predicted.select(*rows.columns, price.alias("predicted_market_price"),
                     price_deviation(price, "msp").alias("predicted_margin")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def request_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    prep = training.prepare(spark, folder)
    return req.drift_by_month(_requests(spark, folder), prep.codes, prep.obs)


def check_request_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions by a model of the reports before the first request, beside the prices reported later."""
    valid = req.validate(_requests(spark, folder)).where("valid")
    manifest = read_table(spark, folder, "report_manifest").select("file_name", F.col("received_at").alias("arrived"))
    obs = join_lookup(training.observation_table(spark, folder), manifest, "file_name")
    first = _requests(spark, folder).agg(F.unix_micros(F.min("received_at"))).first()[0]
    known = obs.where(F.unix_micros("arrived") < F.lit(first)).drop("arrived")
    codes, state = features.fit_feature_state(known)
    rows = features.encoded_observations(known, codes, state).where("NOT is_test")
    primary = next(s for s in models.preset(modeling.PRESET) if s.name == models.PRIMARY)
    return req.later_market_prices(req.predict_requests(valid, models.fit(primary, rows), codes, state), obs)


def _autofill(spark: SparkSession, folder: str) -> DataFrame:
    inp = report_inputs(spark, folder)
    msp = reports.msp_by_crop_year(training.observation_table(spark, folder))
    return req.autofill(_requests(spark, folder), inp.categories, inp.diesel, msp)


def autofill_requests(spark: SparkSession, folder: str) -> DataFrame:
    return req.autofilled_view(_autofill(spark, folder))


def autofill_and_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    completed = req.completed_requests(_autofill(spark, folder))
    scored = _score_table(spark, folder, completed.drop("autofilled"), "autofilled_requests")
    return scored.join(completed.select("request_id", "autofilled"), "request_id")


def _explorer_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "explorer_requests")


def explorer_args(spark: SparkSession, folder: str) -> DataFrame:
    return explorer.explorer_args(_explorer_requests(spark, folder))


def explorer_totals(spark: SparkSession, folder: str) -> DataFrame:
    obs = training.observation_table(spark, folder)
    return explorer.explorer_totals(obs, _explorer_requests(spark, folder))


def search_crops_by_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Crops found by each query's search text as a pattern; queries with an invalid one go to a quarantine table."""
    requests = _explorer_requests(spark, folder)
    texts = requests.where("crop <> ''").withColumn("pattern", F.lower("crop"))
    path = run_path(spark, folder, "quarantine", "crop_patterns")
    crop_search.invalid_patterns(texts).select("query_id", "crop").write.mode("overwrite").parquet(path)
    invalid = spark.read.parquet(path).count()
    if invalid:
        log.warning("%d explorer queries have an invalid search pattern; see %s", invalid, path)
    return crop_search.search_crops(training.observation_table(spark, folder), requests)


def serve_explorer_queries(spark: SparkSession, folder: str) -> DataFrame:
    obs = training.observation_table(spark, folder)
    return explorer.serve_explorer_queries(obs, _explorer_requests(spark, folder))


def serve_scored_explorer_queries(spark: SparkSession, folder: str) -> DataFrame:
    scored = modeling.score_observations(spark, folder)
    return explorer.serve_scored_explorer_queries(scored, _explorer_requests(spark, folder))


def explorer_query_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    return explorer.query_log_summary(_explorer_requests(spark, folder))
