"""Price models: settings, fitting, scoring, cross-validation and the leaderboard.

The tree models are MLlib's, fitted on weighted cells (:mod:`cropgap.operators.cells`);
least squares comes from additive sums (:mod:`cropgap.operators.least_squares`).
A forest is grown as several smaller ones at once, each a job of its own,
and predicts their mean. Metrics are DataFrame aggregates, never collected rows.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropgap import schemas
from cropgap.functions.numbers import round_even
from cropgap.operators import least_squares
from cropgap.operators.cells import BINNED, BINS, cell_r2, cells_of, cells_without, fit_bins, training_cells
from cropgap.operators.features import DEFAULT_SEED, N_FOLDS, fold_number
from cropgap.operators.least_squares import LinearFit
from cropgap.operators.ranking import rank_rows

PREDICTION = "predicted_market_price"


@dataclass(frozen=True)
class ModelSpec:
    """A named model setting: ``kind`` is 'boosted_trees', 'random_forest' or 'linear_regression'."""

    name: str
    kind: str
    params: dict = field(default_factory=dict, hash=False, compare=False)


# Full-size settings: 1000 boosted trees with learning rate 0.05, depth 8, at least
# 3 rows per leaf and 80% row and feature sampling; a forest of 500 trees of depth 10
# with every feature considered at each split. Both use seed 42.
FULL_BOOSTED = dict(maxIter=1000, stepSize=0.05, maxDepth=8, minInstancesPerNode=3,
                    subsamplingRate=0.8, featureSubsetStrategy="0.8", seed=42)
FULL_FOREST = dict(numTrees=500, maxDepth=10, featureSubsetStrategy="all", bootstrap=True, seed=42)
# Boosted trees grow one after the other, at half a second each however few the cells.
STANDARD_BOOSTED = dict(FULL_BOOSTED, maxIter=60, stepSize=0.15, maxDepth=6)
LIGHT_BOOSTED = dict(FULL_BOOSTED, maxIter=12, stepSize=0.3, maxDepth=5)
LIGHT_FOREST = dict(FULL_FOREST, numTrees=20, maxDepth=8)


def _settings(boosted: dict, forest: dict) -> list[ModelSpec]:
    return [ModelSpec("boosted_trees", "boosted_trees", boosted), ModelSpec("random_forest", "random_forest", forest),
            ModelSpec("linear_regression", "linear_regression")]


PRESETS = {"full": _settings(FULL_BOOSTED, FULL_FOREST), "standard": _settings(STANDARD_BOOSTED, FULL_FOREST),
           "light": _settings(LIGHT_BOOSTED, LIGHT_FOREST)}
PRIMARY = "boosted_trees"
# Trees that one job grows; a larger forest is grown by several jobs at once.
JOB_TREES = 50
# Cells that one task goes through.
TASK_CELLS = 200_000


def preset(name: str) -> list[ModelSpec]:
    return PRESETS[name]


def jobs_at_once(df: DataFrame) -> int:
    """As many as the cluster has cores: a fit mostly keeps one task busy, and more fits would wait for each other."""
    return max(1, df.sparkSession.sparkContext.defaultParallelism)


def _parts(spec: ModelSpec, rows: float) -> list:
    """The estimators that together make up a tree model fitted on cells of ``rows`` rows."""
    common = dict(featuresCol="features", labelCol=schemas.TARGET, weightCol="weight", maxBins=BINS)
    params = dict(spec.params)
    # Leaf limits are numbers of rows, which cells carry as their weight.
    limit = min(0.49, params.pop("minInstancesPerNode", 1) / max(rows, 1.0))
    common |= dict(minInstancesPerNode=1, minWeightFractionPerNode=limit)
    if spec.kind == "boosted_trees":
        return [GBTRegressor(**common, predictionCol=PREDICTION, **params)]
    if spec.kind != "random_forest":
        raise ValueError(f"unknown model kind {spec.kind!r}")
    trees, seed = params.pop("numTrees"), params.pop("seed")
    jobs = math.ceil(trees / JOB_TREES)
    # Rows keep their node of every tree, and needn't go down from the root again at each level.
    common |= dict(cacheNodeIds=True)
    return [RandomForestRegressor(**common, **params, predictionCol=f"__part_{j}", seed=seed + j,
                                  numTrees=trees // jobs + (j < trees % jobs)) for j in range(jobs)]


def _joined(bins: Bucketizer, assembler: VectorAssembler, parts: list) -> PipelineModel:
    """Fitted parts as one model of the eight features."""
    stages = [bins, assembler, *parts]
    if parts[0].getPredictionCol() != PREDICTION:
        trees = [p.getNumTrees for p in parts]
        total = " + ".join(f"{n} * {p.getPredictionCol()}" for n, p in zip(trees, parts))
        stages.append(SQLTransformer(statement=f"SELECT *, ({total}) / {sum(trees)} AS {PREDICTION} FROM __THIS__"))
    return PipelineModel(stages)


class Trainer:
    """Fits any settings on the same training rows and their folds.

    The rows are read once for the trees' cells and once for the sums of least
    squares, when first needed. ``written`` stores the cells and reads them back.
    """

    def __init__(self, rows: DataFrame, written=lambda cells: cells.checkpoint(eager=True), seed: int = DEFAULT_SEED,
                 folds: int = N_FOLDS):
        self._rows, self._written, self._seed, self.folds = rows, written, seed, folds
        self._cells = self._bins = self._moments = None

    def _tree_input(self) -> tuple[DataFrame, Bucketizer]:
        if self._cells is None:
            self._bins = fit_bins(self._rows, seed=self._seed)
            cells = self._written(training_cells(self._rows, self._bins, self.folds, self._seed))
            self._cells = cells.coalesce(math.ceil(cells.count() / TASK_CELLS) or 1)
        return self._cells, self._bins

    def _sums(self) -> dict:
        if self._moments is None:
            self._moments = least_squares.moments_by(self._rows, fold_number(self._seed, self.folds))
        return self._moments

    def fit(self, wanted: list[tuple[ModelSpec, int | None]]) -> dict:
        """Fitted models by ``(name, fold)``, each fitted without the rows of that fold (None: on all rows).

        Fits are independent jobs and are submitted from several threads at once.
        """
        fitted, tasks = {}, []
        assembler = VectorAssembler(inputCols=BINNED, outputCol="features")
        for spec, k in wanted:
            if spec.kind == "linear_regression":
                kept = [m for fold, m in sorted(self._sums().items()) if fold != k]
                if not kept:
                    raise ValueError("no training rows")
                fitted[spec.name, k] = least_squares.solve(sum(kept[1:], kept[0]))
                continue
            cells, _ = self._tree_input()
            cells = cells_without(cells, k)
            rows = cells.agg(F.sum("weight")).first()[0] or 0.0
            tasks += [(spec.name, k, part, assembler.transform(cells)) for part in _parts(spec, rows)]
        # Boosted trees grow one after the other, so they start first and the forests fill the gaps.
        tasks.sort(key=lambda t: not isinstance(t[2], GBTRegressor))
        with ThreadPoolExecutor(jobs_at_once(self._rows)) as pool:
            done = list(pool.map(lambda t: t[2].fit(t[3]), tasks))
        for key in dict.fromkeys(t[:2] for t in tasks):
            fitted[key] = _joined(self._bins, assembler, [m for t, m in zip(tasks, done) if t[:2] == key])
        return fitted

    def score_folds(self, fitted: dict) -> list[tuple[str, int, int, float]]:
        """``(name, fold, rows, r2)`` of models that :meth:`fit` made without a fold, on that fold.

        A fold is scored by its cells or sums; the rows aren't read again.
        """

        def score(task: tuple) -> tuple:
            (name, k), model = task
            if isinstance(model, LinearFit):
                held = self._sums().get(k)
                return name, k, held.n if held else 0, least_squares.r2(model, held) if held else None
            cells = cells_of(self._cells, k)
            for stage in model.stages[1:]:
                cells = stage.transform(cells)
            return name, k, *cell_r2(cells, PREDICTION)

        with ThreadPoolExecutor(jobs_at_once(self._rows)) as pool:
            out = list(pool.map(score, [item for item in fitted.items() if item[0][1] is not None]))
        if any(not rows for _, _, rows, _ in out):
            raise ValueError("a cross-validation fold is empty; too few training rows")
        return sorted(out)


def fit(spec: ModelSpec, rows: DataFrame) -> PipelineModel | LinearFit:
    """Fit one setting on the given rows, which have the observation key, the features and the price."""
    return Trainer(rows).fit([(spec, None)])[spec.name, None]


def predict(model: PipelineModel | LinearFit, df: DataFrame) -> DataFrame:
    """``df`` with ``predicted_market_price`` (a double) and no helper columns."""
    if isinstance(model, LinearFit):
        return model.predict(df, PREDICTION)
    out = model.transform(df)
    return out.drop("features", *[c for c in out.columns if c.startswith(("__bin_", "__part_"))])


def _conditional_error_aggs(cond: F.Column, tag: str) -> list:
    y, p = F.col(schemas.TARGET), F.col(PREDICTION)
    e = F.when(cond, y - p)
    return [F.count(e).alias(f"rows_{tag}"), F.sum(e * e).alias(f"sse_{tag}"),
            (F.var_pop(F.when(cond, y)) * F.count(e)).alias(f"sst_{tag}"),
            F.sum(F.abs(e)).alias(f"sae_{tag}")]


def evaluate(name: str, model: PipelineModel | LinearFit, features: DataFrame, fold_r2: DataFrame) -> dict:
    """Unrounded leaderboard figures of a fitted setting: train and test quality and cross-validation.

    One aggregate over the scored rows and one over the fold results; only
    these few numbers reach the driver.
    """
    scored = predict(model, features)
    test = F.col("is_test")
    row = scored.agg(*_conditional_error_aggs(~test, "train"),
                     *_conditional_error_aggs(test, "test")).first().asDict()
    # Cross-validated figures summarise the fold values as reported (4 places).
    reported = round_even("r2", 4)
    cvrow = fold_r2.agg(F.avg(reported).alias("cv_r2"), F.stddev_pop(reported).alias("cv_std")).first()

    def r2(tag):
        sse, sst = row[f"sse_{tag}"], row[f"sst_{tag}"]
        if not row[f"rows_{tag}"]:
            return None
        if sst and sst > 0:
            return 1.0 - sse / sst
        return 1.0 if sse == 0 else 0.0

    def per_row(tag, key):
        n = row[f"rows_{tag}"]
        return row[key] / n if n else None

    rmse = per_row("test", "sse_test")
    return dict(name=name, r2_train=r2("train"), r2_test=r2("test"),
                mae_train=per_row("train", "sae_train"), mae_test=per_row("test", "sae_test"),
                rmse_test=rmse ** 0.5 if rmse is not None else None,
                cv_r2=cvrow["cv_r2"], cv_std=cvrow["cv_std"],
                train_rows=row["rows_train"], test_rows=row["rows_test"])


LEADERBOARD_SCHEMA = ("name string, r2_train double, r2_test double, mae_test double, "
                      "rmse_test double, cv_r2 double, cv_std double")


def leaderboard_frame(spark, results: list[dict]) -> DataFrame:
    rows = [tuple(r[c] for c in ["name", "r2_train", "r2_test", "mae_test", "rmse_test",
                                 "cv_r2", "cv_std"]) for r in results]
    return spark.createDataFrame(rows, LEADERBOARD_SCHEMA)


def rank_leaderboard(rows: DataFrame) -> DataFrame:
    """Round and rank: position by r2_test descending, ties by name."""
    rounded = rows.select(
        "name", round_even("r2_train", 4).alias("r2_train"),
        round_even("r2_test", 4).alias("r2_test"), round_even("mae_test", 2).alias("mae_test"),
        round_even("rmse_test", 2).alias("rmse_test"), round_even("cv_r2", 4).alias("cv_r2"),
        round_even("cv_std", 4).alias("cv_std"))
    return rank_rows(rounded, [F.col("r2_test").desc_nulls_last(), F.col("name")])
