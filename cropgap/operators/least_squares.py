"""Least squares from sums that add up.

Means and products of the features and the price are gathered per fold in one
pass. They can be added, so the same few numbers give the fit over all
training rows, the fit without any one fold, and the error on that fold.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropgap import schemas

COLUMNS = [*schemas.FEATURES, schemas.TARGET]


@dataclass
class Moments:
    """Number of rows, means of ``COLUMNS`` and the sums of products of their deviations."""

    n: int
    means: np.ndarray
    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        if not n:
            return self
        apart = other.means - self.means
        return Moments(n, self.means + apart * other.n / n,
                       self.products + other.products + np.outer(apart, apart) * self.n * other.n / n)


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model; predictions are one column expression."""

    coefficients: list[float]
    intercept: float

    def predict(self, rows: DataFrame, name: str) -> DataFrame:
        terms = (F.col(f).cast("double") * F.lit(c) for f, c in zip(schemas.FEATURES, self.coefficients))
        return rows.withColumn(name, sum(terms, F.lit(self.intercept)))


def moments_by(rows: DataFrame, group: F.Column) -> dict[int, Moments]:
    """:class:`Moments` of the rows for each value of ``group``, in one aggregate."""
    pairs = list(combinations_with_replacement(range(len(COLUMNS)), 2))
    x = [F.col(c).cast("double") for c in COLUMNS]
    found = rows.groupBy(group.alias("group")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in x]).alias("means"),
        F.array(*[F.covar_pop(x[i], x[j]) for i, j in pairs]).alias("products"))
    out = {}
    for r in found.collect():
        products = np.zeros((len(COLUMNS), len(COLUMNS)))
        for (i, j), value in zip(pairs, r["products"]):
            products[i, j] = products[j, i] = value * r["n"]
        out[r["group"]] = Moments(r["n"], np.array(r["means"]), products)
    return out


def solve(moments: Moments) -> LinearFit:
    """The least-squares fit with an intercept; among equally good ones, that of the smallest coefficients."""
    spread = np.sqrt(np.diag(moments.products)[:-1])
    # A constant feature's spread is rounding error, not always zero, and must get no coefficient.
    varies = spread > 1e-9 * np.sqrt(moments.n) * np.abs(moments.means[:-1])
    scale = np.where(varies, spread, np.inf)
    inner = moments.products[:-1, :-1] / np.outer(scale, scale)
    slopes = np.linalg.lstsq(inner, moments.products[:-1, -1] / scale, rcond=1e-9)[0] / scale
    return LinearFit(slopes.tolist(), float(moments.means[-1] - slopes @ moments.means[:-1]))


def r2(fit: LinearFit, held: Moments) -> float:
    """R squared of ``fit`` on the rows behind ``held``."""
    weights = np.r_[-np.array(fit.coefficients), 1.0]
    sse = weights @ held.products @ weights + held.n * (weights @ held.means - fit.intercept) ** 2
    sst = held.products[-1, -1]
    return float(1.0 - sse / sst if sst else sse == 0)
