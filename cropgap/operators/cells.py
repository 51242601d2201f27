"""Weighted training cells: what tree models need to know of any number of rows.

A tree only asks whether a feature is above one of a few thresholds. So every
feature is cut into at most ``BINS`` bins, and rows that fall into the same bins
become one cell with their number, mean price and spread. Splits found on the
cells are those found on the rows, while the number of cells follows the
variety of the data, not its size. A cell lists its rows' sums for each fold,
so that one pass over the rows serves every fit of a cross-validation.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropgap import schemas
from cropgap.operators.features import DEFAULT_SEED, fold_number, row_hash_unit

BINS = 64
# Thresholds of finely graded features are quantiles of about this many rows.
SAMPLE_ROWS = 200_000
BINNED = [f"__bin_{f}" for f in schemas.FEATURES]


def fit_bins(rows: DataFrame, bins: int = BINS, seed: int = DEFAULT_SEED) -> Bucketizer:
    """Cuts each feature between its values if it has few, else at quantiles."""
    rate = min(1.0, SAMPLE_ROWS / max(1, rows.count()))
    sample = rows.where(row_hash_unit(seed, "bins") < rate).select([F.col(f).cast("double").alias(f) for f in schemas.FEATURES])
    steps = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    found = sample.agg(*[F.countDistinct(f).alias(f"n_{f}") for f in schemas.FEATURES],
                       *[F.percentile(f, steps).alias(f) for f in schemas.FEATURES]).first()
    few = [f for f in schemas.FEATURES if found[f"n_{f}"] <= bins]
    values = sample.agg(*[F.sort_array(F.collect_set(f)).alias(f) for f in few]).first() if few else {}
    splits = []
    for f in schemas.FEATURES:
        if f in few:
            cuts = [(a + b) / 2 for a, b in zip(values[f], values[f][1:])] or [0.0]
        else:
            cuts = sorted(set(found[f]))
        splits.append([-float("inf"), *cuts, float("inf")])
    return Bucketizer(splitsArray=splits, inputCols=schemas.FEATURES, outputCols=BINNED)


def training_cells(rows: DataFrame, bins: Bucketizer, folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """``(binned features, folds)``: one cell for all rows that share all bins.

    ``folds`` lists ``(fold, weight, market_price, spread)`` for each fold that has rows in the cell:
    their number, their mean price and the sum of squared deviations from it.
    """
    y = F.col(schemas.TARGET)
    # The bins are plain numbers to the trees, not categories.
    binned = bins.transform(rows.withColumn("fold", fold_number(seed, folds))).select(
        "fold", schemas.TARGET, *[F.col(b).alias(b, metadata={}) for b in BINNED])
    n = F.count(F.lit(1)).cast("double")
    parts = binned.groupBy("fold", *BINNED).agg(n.alias("weight"), (F.var_pop(y) * n).alias("spread"), F.avg(y).alias(schemas.TARGET))
    return parts.groupBy(*BINNED).agg(F.sort_array(F.collect_list(F.struct("fold", "weight", schemas.TARGET, "spread"))).alias("folds"))


def cells_without(cells: DataFrame, fold: int | None) -> DataFrame:
    """``(binned features, weight, market_price)`` of the rows outside a fold (None: of all rows).

    Folds are added in their order, so that the same rows always give the same sums.
    """
    kept = cells.select(*BINNED, F.filter("folds", lambda p: p.fold != F.lit(fold or 0)).alias("folds")).where(F.size("folds") > 0)
    weight = F.aggregate("folds", F.lit(0.0), lambda total, p: total + p.weight)
    prices = F.aggregate("folds", F.lit(0.0), lambda total, p: total + p.weight * p[schemas.TARGET])
    return kept.select(*BINNED, weight.alias("weight"), (prices / weight).alias(schemas.TARGET))


def cells_of(cells: DataFrame, fold: int) -> DataFrame:
    """``(binned features, fold, weight, market_price, spread)`` of the rows in a fold."""
    return cells.select(*BINNED, F.inline(F.filter("folds", lambda p: p.fold == F.lit(fold))))


def cell_r2(scored: DataFrame, prediction: str) -> tuple[int, float | None]:
    """Number of rows behind scored cells and R squared over those rows."""
    y, p, w = F.col(schemas.TARGET), F.col(prediction), F.col("weight")
    mean = scored.agg(F.sum(w * y) / F.sum(w)).first()[0]
    row = scored.agg(F.sum(w).alias("n"), F.sum(F.col("spread") + w * (y - p) ** 2).alias("sse"),
                     F.sum(F.col("spread") + w * (y - F.lit(mean)) ** 2).alias("sst")).first()
    if not row["n"]:
        return 0, None
    return int(row["n"]), 1.0 - row["sse"] / row["sst"] if row["sst"] else float(row["sse"] == 0)
