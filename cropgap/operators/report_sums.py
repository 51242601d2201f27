"""Summary reports from stored partial sums.

Observations are summed once into cells of crop, season, year and category. Cells of
new observations are added to the stored ones, and the reports follow from the cells,
so lines that were summed before are never read again. Sums are exact decimals:
the reports equal those of a full run, in whatever order and portions lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropgap.functions.numbers import LARGEST_EXACT, exact_mean_rounded, exact_sum, sql_exact_mean
from cropgap.operators.ingest import OBSERVATIONS_CTE

CELL = ["crop", "season", "year", "category"]
MEASURES = {"avg_margin": "broker_margin_pct", "avg_price": "market_price", "avg_msp": "msp"}
REPORTS = {"crop": "crop", "season": "season", "year": "year"}


def cell_sums(obs: DataFrame) -> DataFrame:
    """Observations summed per cell: their number, and for each measure what its exact mean needs."""
    sums = [F.count("*").alias("observations")]
    for name, column in MEASURES.items():
        value = F.col(column)
        fits = F.when(F.abs(value) < LARGEST_EXACT, value)
        sums += [exact_sum(fits).alias(f"{name}_sum"), F.count(fits).alias(f"{name}_count"),
                 # Only for values too large for the exact sum.
                 F.sum(value).alias(f"{name}_double"), F.count(value).alias(f"{name}_all")]
    return obs.groupBy(*CELL).agg(*sums)


def add_sums(cells: DataFrame, keys: list[str]) -> DataFrame:
    """Cells with equal ``keys`` added up."""
    return cells.groupBy(*keys).agg(*[F.sum(c).cast(t).alias(c) for c, t in cells.dtypes if c not in (*CELL, *keys)])


def reports_from_sums(cells: DataFrame) -> DataFrame:
    """The crop, season and year reports, one row per report, label and category."""
    labels = F.inline(F.array(*[F.struct(F.lit(r).alias("report"), F.col(c).alias("label")) for r, c in REPORTS.items()]))
    sums = [c for c in cells.columns if c not in CELL]
    added = add_sums(cells.select(labels, "category", *sums), ["report", "label", "category"])

    def mean(name: str):
        exact = exact_mean_rounded(f"{name}_sum", f"{name}_count", 2)
        return F.when(F.col(f"{name}_all") > F.col(f"{name}_count"), F.col(f"{name}_double") / F.col(f"{name}_all")).otherwise(exact)

    return added.select("report", "label", "category", "observations", *[mean(name).alias(name) for name in MEASURES])


SUMMED_REPORTS_SQL = f"WITH {OBSERVATIONS_CTE}" + " UNION ALL ".join(f"""
SELECT '{report}' AS report, {column} AS label, category, count(*) AS observations,
       {", ".join(f"{sql_exact_mean(c, 2)} AS {name}" for name, c in MEASURES.items())}
FROM obs GROUP BY {column}, category""" for report, column in REPORTS.items())
