"""What the coming year's prices would be if support prices and arrivals stay as in the latest year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropgap.functions.numbers import year_int
from cropgap.operators.lookups import join_lookup
from cropgap.operators.reports import usual_support_prices

PAIR = ["crop", "season"]


def median_by(rows: DataFrame, keys: list[str], column: str) -> DataFrame:
    """``(*keys, column)``: the exact median, halfway between the middle values of an even number.

    Equal values are counted before they are put in order, so a large group costs its
    different values, sorted with spill. Groups without a value are left out; keys aren't null.
    """
    counts = rows.where(F.col(column).isNotNull()).groupBy(*keys, column).agg(F.count("*").alias("n"))
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("total"))
    line = Window.partitionBy(*keys).orderBy(column)
    placed = join_lookup(counts.withColumn("upto", F.sum("n").over(line)), totals, keys)

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("upto") > rank, F.col(column)))

    low, high = at(F.floor((F.col("total") - 1) / 2)), at(F.floor(F.col("total") / 2))
    return placed.groupBy(*keys).agg((low + (high - low) / 2).alias(column))


def coming_year(rows: DataFrame, obs: DataFrame, diesel: DataFrame) -> DataFrame:
    """One row for each crop and season of the latest year in ``rows``, with next year's expected inputs.

    ``rows`` are the observations that models learn from, ``obs`` all of them. The
    commonest category, median arrivals and usual support price of the latest year
    are kept; diesel takes the latest price known for the coming year or before.
    Without rows there is no forecast.
    """
    latest = rows.agg(F.max("year_int")).first()[0]
    now = rows.where(F.col("year_int") == F.lit(latest))
    kinds = now.groupBy(*PAIR, "category").agg(F.count("*").alias("n"))
    kinds = kinds.groupBy(*PAIR).agg(F.min_by("category", F.struct(-F.col("n"), F.col("category"))).alias("category"))
    prices = usual_support_prices(obs.where(F.col("year_int") == F.lit(latest))).select("crop", F.col("usual_msp").alias("msp"))
    known = diesel.withColumn("from", year_int("year")).where(F.col("from") <= F.lit(latest) + 1)
    price = known.agg(F.max_by("diesel_price", F.struct("from", "year")).alias("diesel_price"))
    pairs = join_lookup(join_lookup(kinds, median_by(now, PAIR, "arrival_volume"), PAIR), prices, "crop")
    # One price for all pairs.
    return pairs.crossJoin(F.broadcast(price)).select(
        *PAIR, "category", (F.lit(latest) + 1).cast("int").alias("year_int"), "msp", "arrival_volume", "diesel_price")
