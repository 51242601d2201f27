"""The training job: observations, features, models, scoring, explanations and reports.

Intermediate tables are written once to the shared work folder and read
back, which cuts lineage (an executor lost later recomputes from the written
files, not from the raw reports) and lets every model fit read the same
feature table. Within one session the fitted state is remembered per data
folder and preset, so queries that share a model do not refit it.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropgap import schemas
from cropgap.operators import features, ingest, models
from cropgap.operators.features import FeatureState
from cropgap.operators.lookups import require_unique_keys
from cropgap.session import fresh_path, input_version, is_written, stable_path
from cropgap.sources.tables import report_inputs

log = logging.getLogger(__name__)

MODEL_INPUTS = "{report_lines,report_manifest,crop_categories,diesel_prices}"

_PREPARED: dict = {}
_TRAINED: dict = {}


def _key(spark: SparkSession, *parts) -> str:
    """Names what is built from a data folder (the first part): changed input files give another name."""
    version = input_version(spark, parts[0], MODEL_INPUTS)
    return hashlib.sha1("|".join([version, *map(str, parts)]).encode()).hexdigest()[:16]


@dataclass
class Prepared:
    """Observations and the encoded feature rows of one input folder, written and read back."""

    obs: DataFrame
    wide: DataFrame
    codes: DataFrame
    state: FeatureState | None = None
    path: str = ""


def write_observations(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Ingest with every check, write the observation table and read it back.

    Stops before writing when a lookup key repeats; logs listed files that
    never arrived and the observations per year.
    """
    inp = report_inputs(spark, folder)
    require_unique_keys(inp.manifest, inp.categories, inp.diesel)
    missing = ingest.count_missing_files(inp.lines, inp.manifest)
    if missing:
        log.warning("%d listed report files have no lines", missing)
    obs = ingest.observations(inp, check_keys=False)
    obs.write.mode("overwrite").parquet(path)
    back = spark.read.schema(schemas.OBSERVATIONS).parquet(path)
    for r in back.groupBy("year").count().orderBy("year").collect():
        log.info("observations in %s: %d", r["year"], r["count"])
    return back


def observation_table(spark: SparkSession, folder: str) -> DataFrame:
    """The observation table of a folder, ingested and written once for each state of its input."""
    path = stable_path(spark, "observations", _key(spark, folder))
    if not is_written(spark, path):
        return write_observations(spark, folder, path)
    return spark.read.schema(schemas.OBSERVATIONS).parquet(path)


def prepare(spark: SparkSession, folder: str, seed: int = features.DEFAULT_SEED) -> Prepared:
    """Observations, fitted feature state and the encoded rows, cached per session and folder."""
    name = _key(spark, folder, seed)
    key = (spark.sparkContext.applicationId, name)
    if key in _PREPARED:
        return _PREPARED[key]
    base = stable_path(spark, "prepared", name)
    obs = observation_table(spark, folder)
    codes, state = features.fit_feature_state(obs, seed)
    state.set_aside = features.count_set_aside(obs)
    if state.set_aside:
        log.warning("%d observations set aside for a missing feature input", state.set_aside)
    features.save_state(spark, f"{base}/state", codes, state)
    codes, state = features.load_state(spark, f"{base}/state")
    wide = features.encoded_observations(obs, codes, state)
    wide.write.mode("overwrite").parquet(f"{base}/encoded")
    wide = spark.read.parquet(f"{base}/encoded")
    prep = Prepared(obs=obs, wide=wide, codes=codes, state=state, path=base)
    _PREPARED[key] = prep
    return prep


class Trained:
    """The models of one preset on one folder; each is fitted or loaded when it is first asked for.

    Tree models are saved with the feature state under ``model_path``, so a later
    run on the same input loads them.
    """

    def __init__(self, spark: SparkSession, prepared: Prepared, specs: list, seed: int, model_path: str):
        self.prepared, self.specs, self.model_path = prepared, specs, model_path
        self._spark = spark
        self._trainer = trainer(spark, prepared, seed)
        self._models: dict = {}
        self._evaluated: tuple[DataFrame, list] | None = None

    def path(self, name: str) -> str:
        return f"{self.model_path}/{name}"

    def model(self, name: str):
        if name not in self._models:
            if is_written(self._spark, f"{self.path(name)}/state/feature_state"):
                self._models[name] = load_model(self._spark, self.path(name))[0]
            else:
                spec = next(s for s in self.specs if s.name == name)
                self._keep(name, self._trainer.fit([(spec, None)])[name, None])
        return self._models[name]

    def _keep(self, name: str, model) -> None:
        if isinstance(model, PipelineModel):
            save_model(self._spark, self.path(name), model, self.prepared)
        self._models[name] = model

    @property
    def primary_model(self) -> PipelineModel:
        return self.model(models.PRIMARY)

    def _evaluate(self) -> tuple[DataFrame, list]:
        if self._evaluated is None:
            # Whole fits that are missing run beside those of the folds.
            missing = [s for s in self.specs if s.name not in self._models
                       and not is_written(self._spark, f"{self.path(s.name)}/state/feature_state")]
            fitted = self._trainer.fit(with_folds(self.specs, missing, self._trainer.folds))
            for s in missing:
                self._keep(s.name, fitted[s.name, None])
            whole = {s.name: self.model(s.name) for s in self.specs}
            self._evaluated = evaluate_settings(self._spark, self.prepared, self._trainer.score_folds(fitted), whole)
        return self._evaluated

    @property
    def cv(self) -> DataFrame:
        """``(name, fold, rows, r2)`` of every model."""
        return self._evaluate()[0]

    @property
    def results(self) -> list:
        """Leaderboard figures of every model, unrounded."""
        return self._evaluate()[1]


def trainer(spark: SparkSession, prep: Prepared, seed: int, folds: int = features.N_FOLDS) -> models.Trainer:
    """Fits on the training rows of ``prep``; their cells are written to the work folder."""

    def written(cells: DataFrame) -> DataFrame:
        path = fresh_path(spark, "cells")
        cells.write.parquet(path)
        return spark.read.schema(cells.schema).parquet(path)

    return models.Trainer(prep.wide.where(~F.col("is_test")), written, seed, folds)


def with_folds(specs: list, whole: list, folds: int) -> list:
    """The fits of ``whole`` on all rows and of ``specs`` without each fold; slow ones start first."""
    return [(s, None) for s in whole] + [(s, k) for s in specs for k in range(1, folds + 1)]


def evaluate_settings(spark: SparkSession, prep: Prepared, fold_rows: list, fitted: dict) -> tuple[DataFrame, list]:
    """Fold results and leaderboard figures of fitted settings."""
    cvs = spark.createDataFrame(fold_rows, "name string, fold int, rows bigint, r2 double")
    return cvs, [models.evaluate(name, model, prep.wide, cvs.where(F.col("name") == name)) for name, model in fitted.items()]


def fit_settings(spark: SparkSession, prep: Prepared, specs: list, seed: int,
                 cv_folds: int = features.N_FOLDS) -> tuple[dict, DataFrame, list]:
    """Fit each setting on the training rows, cross-validate it and evaluate it."""
    fitter = trainer(spark, prep, seed, cv_folds)
    fitted = fitter.fit(with_folds(specs, specs, cv_folds))
    whole = {s.name: fitted[s.name, None] for s in specs}
    return whole, *evaluate_settings(spark, prep, fitter.score_folds(fitted), whole)


def train(spark: SparkSession, folder: str, preset: str = "standard",
          seed: int = features.DEFAULT_SEED) -> Trained:
    """The models of a preset for a folder's present input, shared by all queries of a session."""
    name = _key(spark, folder, preset, seed)
    key = (spark.sparkContext.applicationId, name)
    if key not in _TRAINED:
        _TRAINED[key] = Trained(spark, prepare(spark, folder, seed), models.preset(preset), seed, stable_path(spark, "models", name))
    return _TRAINED[key]


def saved_model(spark: SparkSession, folder: str, preset: str = "standard",
                seed: int = features.DEFAULT_SEED) -> str:
    """Path of the primary model for a folder's present input; trains only if no run has saved one."""
    path = f"{stable_path(spark, 'models', _key(spark, folder, preset, seed))}/{models.PRIMARY}"
    # The feature state is written last.
    if not is_written(spark, f"{path}/state/feature_state"):
        train(spark, folder, preset, seed).model(models.PRIMARY)
    return path


def save_model(spark: SparkSession, path: str, model: PipelineModel, prep: Prepared) -> None:
    """The primary pipeline plus label codes, median and scaling bounds, in one folder."""
    model.write().overwrite().save(f"{path}/pipeline")
    features.save_state(spark, f"{path}/state", prep.codes, prep.state)


def load_model(spark: SparkSession, path: str):
    """The saved pipeline, label codes and feature state."""
    model = PipelineModel.load(f"{path}/pipeline")
    codes, state = features.load_state(spark, f"{path}/state")
    return model, codes, state


def scored_observations(t: Trained, model: PipelineModel | None = None) -> DataFrame:
    """Every encoded row with its prediction, predicted margin and residual (unrounded)."""
    from cropgap.functions.numbers import price_deviation

    out = models.predict(model or t.primary_model, t.prepared.wide)
    out = out.withColumn("predicted_margin", price_deviation(models.PREDICTION, "msp"))
    out = out.withColumn("residual", F.col("broker_margin_pct") - F.col("predicted_margin"))
    return out.select(*schemas.SCORED.fieldNames())


def leaderboard(spark: SparkSession, t: Trained) -> DataFrame:
    return models.rank_leaderboard(models.leaderboard_frame(spark, t.results))


def explanation_report(importance: DataFrame, points: DataFrame) -> DataFrame:
    """Per feature: importance, std, position and the sampled contribution points."""
    empty = F.array().cast("array<struct<shap_value:double,feature_val:double>>")
    return (importance.join(points, "feature", "left")
            .select("feature", "importance", "std", F.col("rank").alias("position"),
                    F.coalesce("n_points", F.lit(0)).alias("n_points"),
                    F.coalesce("points", empty).alias("points")))
