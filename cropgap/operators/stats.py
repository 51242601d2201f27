"""Order statistics: an exact median without one giant buffer, and a bounded-error one.

Spark's exact ``median``/``percentile`` keeps every value of a group in one
aggregation buffer, so a global median would gather the whole column in a
single task. :func:`exact_median` instead narrows a bracket around the middle
rank with ``percentile_approx`` (a mergeable sketch), counting exactly how
many rows fall below and inside the bracket, until the bracket holds few
enough distinct values to read off the answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000
BRACKET_ROWS = 20_000


def _kth_values(df: DataFrame, col: str, ranks: list[int]) -> list[float]:
    """The values at the given 0-based ranks of the non-null ``col`` (ranks are adjacent)."""
    x = F.col(col)
    lo, hi = None, None          # inclusive value bracket; None means unbounded
    below = 0                    # rows strictly below the bracket
    target = ranks[0]
    width = 4.0 / SKETCH_ACCURACY
    while True:
        inside = x.isNotNull()
        if lo is not None:
            inside = inside & (x >= F.lit(lo))
        if hi is not None:
            inside = inside & (x <= F.lit(hi))
        sub = df.where(inside).select(x.alias("v"))
        m, vmin, vmax = sub.agg(F.count("v"), F.min("v"), F.max("v")).first()
        if vmin == vmax:
            return [vmin for _ in ranks]
        distinct_bound = sub.agg(F.approx_count_distinct("v", 0.05)).first()[0]
        if m <= BRACKET_ROWS or distinct_bound <= BRACKET_ROWS // 4:
            counts = (sub.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
                      .orderBy("v").collect())
            out, seen = [], below
            want = list(ranks)
            for row in counts:
                seen_next = seen + row["n"]
                while want and want[0] < seen_next:
                    out.append(row["v"])
                    want.pop(0)
                seen = seen_next
            return out
        frac = (target - below) / m
        p_lo, p_hi = max(0.0, frac - width), min(1.0, frac + width)
        q_lo, q_hi = sub.agg(F.percentile_approx("v", [p_lo, p_hi], SKETCH_ACCURACY)).first()[0]
        n_lt, n_in = sub.agg(F.count_if(F.col("v") < F.lit(q_lo)),
                             F.count_if((F.col("v") >= F.lit(q_lo)) & (F.col("v") <= F.lit(q_hi)))
                             ).first()
        if below + n_lt <= ranks[0] and ranks[-1] < below + n_lt + n_in:
            below += n_lt
            lo, hi = q_lo, q_hi
            width = 4.0 / SKETCH_ACCURACY
        else:
            width *= 4.0


def exact_median(df: DataFrame, col: str) -> tuple[float | None, int]:
    """The exact median of the non-null values of ``col`` and their count.

    The middle value for an odd count, the mean of the two middle values for
    an even one; repeated values count each time.
    """
    n = df.where(F.col(col).isNotNull()).count()
    if n == 0:
        return None, 0
    ranks = sorted({(n - 1) // 2, n // 2})
    vals = _kth_values(df, col, ranks)
    return (vals[0] if len(vals) == 1 else (vals[0] + vals[1]) / 2.0), n


def exact_median_frame(df: DataFrame, col: str, name: str) -> DataFrame:
    """:func:`exact_median` as a one-row DataFrame ``(name, rows)``."""
    median, n = exact_median(df, col)
    spark = df.sparkSession
    return spark.createDataFrame([(median, n)], f"{name} double, rows bigint")


def approx_median(df: DataFrame, col: str, name: str,
                  accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """One row: a value of ``col`` whose rank is within n / accuracy of the middle, and n.

    ``percentile_approx`` merges per-partition sketches, so no task holds
    more than the sketch; its answer is always one of the input values.
    """
    x = F.col(col)
    return df.agg(F.percentile_approx(x, 0.5, accuracy).cast("double").alias(name),
                  F.count(x).alias("rows"))


def _arrival_median_sql() -> str:
    from cropgap.operators.ingest import OBSERVATIONS_CTE
    return (f"WITH {OBSERVATIONS_CTE} SELECT CAST(median(arrival_volume) AS DOUBLE) "
            f"AS arrival_median, count(arrival_volume) AS rows FROM obs")


# Reference SQL (DuckDB): the interpolated median of all observations.
ARRIVAL_MEDIAN_SQL = _arrival_median_sql()
