"""Summary reports over the observation table.

Every report is a partial-then-final aggregate: a hot crop or year adds one
row per map task to the shuffle, never a whole group to one task. Means of
prices, arrivals and MSPs are exact decimal means, so their rounding to two
places does not depend on the order in which partitions are summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropgap import schemas
from cropgap.functions.numbers import exact_mean, round_even, sql_exact_mean, sql_round_even
from cropgap.functions.text import price_note, signed_percent_label
from cropgap.operators.ingest import OBSERVATIONS_CTE
from cropgap.operators.lookups import broadcast_if_small
from cropgap.operators.ranking import rank_rows

M = "broker_margin_pct"
OBS_ORDER = ["file_name", "line_no", "season"]


def crop_analysis(obs: DataFrame) -> DataFrame:
    """Margin, price, arrival and MSP per (crop, category), ranked by average margin."""
    agg = obs.groupBy("crop", "category").agg(
        exact_mean(M, 2).alias("avg_margin"),
        round_even(F.max(M), 2).alias("max_margin"),
        round_even(F.min(M), 2).alias("min_margin"),
        F.count(M).alias("records"),
        exact_mean("arrival_volume", 2).alias("avg_arrival"),
        exact_mean("market_price", 2).alias("avg_price"),
        exact_mean("msp", 2).alias("avg_msp"))
    return rank_rows(agg, [F.col("avg_margin").desc_nulls_last(), F.col("crop").asc(),
                           F.col("category").asc_nulls_last()])


def season_analysis(obs: DataFrame) -> DataFrame:
    """Margin, price and MSP per (season, category)."""
    return obs.groupBy("season", "category").agg(
        exact_mean(M, 2).alias("avg_margin"),
        exact_mean("market_price", 2).alias("avg_price"),
        exact_mean("msp", 2).alias("avg_msp"),
        F.count(M).alias("records"))


def year_trend(obs: DataFrame) -> DataFrame:
    """Margin, MSP and market price per (year label, category)."""
    return obs.groupBy("year", "category").agg(
        exact_mean(M, 2).alias("avg_margin"),
        exact_mean("msp", 2).alias("avg_msp"),
        exact_mean("market_price", 2).alias("avg_price"))


def overview_kpis(obs: DataFrame) -> DataFrame:
    """Headline figures in one row.

    The extreme crops are those of the single highest and lowest row, the
    first row in (file_name, line_no, season) order winning a tie.
    """
    m = F.col(M)
    order_key = [F.col(c) for c in OBS_ORDER]
    return obs.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("crop").alias("total_crops"),
        F.sort_array(F.collect_set("year")).alias("years_covered"),
        exact_mean(m, 2).alias("avg_broker_margin"),
        round_even(F.max(m), 2).alias("max_broker_margin"),
        round_even(F.min(m), 2).alias("min_broker_margin"),
        round_even(F.try_divide(F.count_if(m > 0) * F.lit(100.0), F.count(F.lit(1))), 1)
        .alias("pct_above_msp"),
        F.min_by(F.when(m.isNotNull(), F.col("crop")),
                 F.when(m.isNotNull(), F.struct(-m, *order_key))).alias("highest_margin_crop"),
        F.min_by(F.when(m.isNotNull(), F.col("crop")),
                 F.when(m.isNotNull(), F.struct(m, *order_key))).alias("lowest_margin_crop"))


def category_breakdown(crops: DataFrame) -> DataFrame:
    """Mean of the rounded per-crop average margins of :func:`crop_analysis`, per category.

    A null category is shown as 'Unknown'; a null crop average counts as 0.
    """
    agg = (crops.groupBy(F.coalesce("category", F.lit("Unknown")).alias("category"))
           .agg(exact_mean(F.coalesce("avg_margin", F.lit(0.0)), 2).alias("avg_margin")))
    return rank_rows(agg, [F.col("avg_margin").desc(), F.col("category").asc()])


def _heatmap_means(obs: DataFrame) -> DataFrame:
    """Per crop with a non-null margin: the mean margin of each season (exact decimal mean
    rounded to 2 places), null if the season has none."""
    return (obs.where(F.col(M).isNotNull()).groupBy("crop")
            .agg(*[exact_mean(F.when(F.col("season") == F.lit(s), F.col(M)), 2).alias(s.lower())
                   for s in schemas.SEASON_NAMES]))


def crop_season_heatmap(obs: DataFrame) -> DataFrame:
    """Mean margin per crop and season as a crop-by-season matrix; empty cells are 0."""
    return _heatmap_means(obs).select(
        "crop", *[F.coalesce(F.col(s.lower()), F.lit(0.0)).alias(s.lower())
                  for s in schemas.SEASON_NAMES])


def heatmap_cells(obs: DataFrame) -> DataFrame:
    """One row per crop and season of the heatmap, marking the cells filled with zero."""
    cells = F.array(*[F.struct(F.lit(s).alias("season"),
                               F.coalesce(F.col(s.lower()), F.lit(0.0)).alias("margin"),
                               F.col(s.lower()).isNull().alias("filled"))
                      for s in schemas.SEASON_NAMES])
    return _heatmap_means(obs).select("crop", F.inline(cells))


def heatmap_extremes(cells: DataFrame) -> DataFrame:
    """The highest and the lowest heatmap cell, ties to the first crop, then Kharif."""
    cell = F.struct("crop", "season", "margin")
    both = cells.agg(
        F.min_by(cell, F.struct(-F.col("margin"), "crop", "season")).alias("highest"),
        F.min_by(cell, F.struct(F.col("margin"), "crop", "season")).alias("lowest"))
    out = both.select(F.inline(F.array(
        F.struct(F.lit("highest").alias("extreme"), F.col("highest").alias("cell")),
        F.struct(F.lit("lowest").alias("extreme"), F.col("lowest").alias("cell")))))
    return (out.where(F.col("cell").isNotNull())
            .select("extreme", "cell.crop", "cell.season", "cell.margin"))


def heatmap_matrix(heatmap: DataFrame) -> DataFrame:
    """The heatmap as one nested row: sorted crop names, season names and a value matrix."""
    rows = F.sort_array(F.collect_list(F.struct(
        "crop", F.array(*[F.col(s.lower()) for s in schemas.SEASON_NAMES]).alias("v"))))
    return heatmap.agg(rows.alias("rows")).select(
        F.transform("rows", lambda r: r["crop"]).alias("crops"),
        F.array(*[F.lit(s) for s in schemas.SEASON_NAMES]).alias("seasons"),
        F.transform("rows", lambda r: r["v"]).alias("values"))


def heatmap_matrix_cells(matrix: DataFrame) -> DataFrame:
    """Flatten :func:`heatmap_matrix` back into (crop, season, margin) rows."""
    return (matrix.select("seasons", F.posexplode(F.arrays_zip("crops", "values")).alias("i", "r"))
            .select(F.col("r.crops").alias("crop"),
                    F.inline(F.arrays_zip(F.col("seasons").alias("season"),
                                          F.col("r.values").alias("margin")))))


def load_profile(obs: DataFrame) -> DataFrame:
    """Rows, distinct dimension values, margin and price range per year label and in total.

    The total row (year null) comes from a global aggregate, so it is present
    even when there are no observations.
    """
    def aggs():
        return [F.count(F.lit(1)).alias("records"), F.count_distinct("crop").alias("crops"),
                F.count_distinct("category").alias("categories"),
                F.count_distinct("season").alias("seasons"),
                F.min(M).alias("min_margin"), F.max(M).alias("max_margin"),
                F.min("market_price").alias("min_price"), F.max("market_price").alias("max_price")]
    per_year = obs.groupBy("year").agg(*aggs())
    total = obs.agg(*aggs()).select(F.lit(None).cast("string").alias("year"), "*")
    return per_year.unionByName(total)


def dimension_values(obs: DataFrame, dimensions: list[str]) -> DataFrame:
    """Distinct non-null (dimension, value) pairs of the given observation columns."""
    stacked = obs.select(F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
        for d in dimensions])))
    return stacked.where(F.col("value").isNotNull()).distinct()


def dimension_catalog(obs: DataFrame, diesel: DataFrame, categories: DataFrame | None = None) -> DataFrame:
    """Selectable values: crops, categories and seasons from the data, years from the diesel lookup.

    Before there are any observations, crops and categories come from ``categories``
    if given, with every season.
    """
    if categories is not None and obs.isEmpty():
        seasons = F.array(*map(F.lit, schemas.SEASON_NAMES))
        obs = categories.select("crop", "category", F.explode(seasons).alias("season"))
    years = diesel.select(F.lit("year").alias("dimension"), F.col("year").alias("value")) \
        .where(F.col("value").isNotNull()).distinct()
    values = dimension_values(obs, ["crop", "category", "season"]).unionByName(years)
    return rank_rows(values, ["value"], by=["dimension"])


def msp_by_crop_year(obs: DataFrame) -> DataFrame:
    """One MSP per (crop, year): that of the last row in (file_name, line_no, season) order."""
    return obs.groupBy("crop", "year").agg(
        F.max_by("msp", F.struct(*OBS_ORDER)).alias("msp"))


def margin_bands(obs: DataFrame) -> DataFrame:
    """Display band of each margin: 'high' (>= 10), 'mid' (0 to 10) or 'low' (< 0), and a label."""
    m2 = round_even(M, 2)
    band = (F.when(m2 >= 10, F.lit("high")).when(m2 >= 0, F.lit("mid"))
            .when(m2 < 0, F.lit("low")))
    return obs.select("file_name", "line_no", "season", m2.alias("margin2"), band.alias("band"),
                      (m2 >= 0).alias("above_msp"), signed_percent_label(m2).alias("label"))


def price_notes(obs: DataFrame) -> DataFrame:
    """The sentence stating each observed price against its MSP, for rows with a margin."""
    return (obs.where(F.col(M).isNotNull())
            .select("file_name", "line_no", "season",
                    price_note("market_price", "msp", M).alias("note")))


def margin_trend_by_crop(obs: DataFrame) -> DataFrame:
    """Per crop and year: mean margin and its change from the year before.

    Labels of one year (``2021`` and ``2021-22``) count together. The change is
    the difference of the two rounded means, as displayed, and null when the
    crop has no mean for the year before. Rows without a year are left out.
    """
    from pyspark.sql import Window

    per_year = (obs.where(F.col(M).isNotNull() & F.col("year_int").isNotNull())
                .groupBy("crop", "year_int").agg(exact_mean(M, 2).alias("avg_margin")))
    w = Window.partitionBy("crop").orderBy("year_int")
    follows = F.lag("year_int").over(w) == F.col("year_int") - 1
    return per_year.select(
        "crop", "year_int", "avg_margin",
        F.when(follows, round_even(F.col("avg_margin") - F.lag("avg_margin").over(w), 2)).alias("change"))


def year_trend_wide(trend: DataFrame) -> DataFrame:
    """:func:`year_trend` as one row per year label with its categories' margins.

    ``categories`` lists ``(category, avg_margin)`` by name, the margin rounded
    again to one place. Names that differ only in case stay apart. A null
    category is shown as 'Unknown'.
    """
    cell = F.struct(F.coalesce("category", F.lit("Unknown")).alias("category"),
                    round_even("avg_margin", 1).alias("avg_margin"))
    return trend.groupBy("year").agg(F.array_sort(F.collect_list(cell)).alias("categories"))


def support_prices_by_crop(msp: DataFrame) -> DataFrame:
    """:func:`msp_by_crop_year` with one row per crop: its ``(year, msp)`` pairs by year label."""
    return msp.groupBy("crop").agg(F.array_sort(F.collect_list(F.struct("year", "msp"))).alias("prices"))


def _priced_lines(obs: DataFrame) -> DataFrame:
    return obs.select("file_name", "line_no", "crop", "year_int", "msp").dropDuplicates(["file_name", "line_no"])


def usual_support_prices(obs: DataFrame) -> DataFrame:
    """Per crop and year, the support price on most lines, the lowest of several, with ``lines`` and ``usual_lines``."""
    prices = _priced_lines(obs).groupBy("crop", "year_int", "msp").agg(F.count("*").alias("n"))
    return prices.groupBy("crop", "year_int").agg(
        F.max_by("msp", F.struct("n", -F.col("msp"))).alias("usual_msp"),
        F.sum("n").alias("lines"), F.max("n").alias("usual_lines"))


def conflicting_support_prices(obs: DataFrame) -> DataFrame:
    """Report lines whose support price differs from the usual one of their crop and year.

    The usual price is the one on most lines, the lowest of several. A line
    counts once, even with both seasons.
    """
    lines = _priced_lines(obs)
    usual = usual_support_prices(obs).withColumnsRenamed({"crop": "c", "year_int": "y"})
    same = (F.col("crop") == F.col("c")) & F.col("year_int").eqNullSafe(F.col("y"))
    return lines.join(broadcast_if_small(usual), same).where("msp != usual_msp").drop("c", "y")


def support_price_shortfall(obs: DataFrame) -> DataFrame:
    """Per crop and year: quintals sold below the support price, and the rupees their sellers missed."""
    volume = F.col("arrival_volume")
    below = lambda c: F.coalesce(F.sum(F.when(F.col("market_price") < F.col("msp"), c)), F.lit(0.0))
    totals = obs.groupBy("crop", "year_int").agg(
        F.sum(volume).alias("arrival_volume"), below(volume).alias("below_volume"),
        below((F.col("msp") - F.col("market_price")) * volume).alias("shortfall"))
    return totals.select("crop", "year_int", "arrival_volume", "below_volume",
                         (100 * F.col("below_volume") / volume).alias("below_pct"), "shortfall")


def overview_document(kpis: DataFrame, drivers: DataFrame, trend: DataFrame, breakdown: DataFrame) -> DataFrame:
    """The overview page as one row: headline figures, top two drivers, year trend and category breakdown.

    The arguments are the results of :func:`overview_kpis`, ``top_drivers``,
    :func:`year_trend` and :func:`category_breakdown`.
    """
    def driver(rank: int):
        name = F.max(F.when((F.col("k") == 2) & (F.col("rank") == rank), F.col("feature")))
        return drivers.agg(F.coalesce(name, F.lit(""))).scalar()

    years = trend.agg(F.array_sort(F.collect_list(F.struct(
        "year", F.col("category").isNull().alias("none"), "category", "avg_margin", "avg_msp", "avg_price"))).alias("v"))
    categories = breakdown.agg(F.array_sort(F.collect_list(F.struct("position", "category", "avg_margin"))).alias("v"))
    return kpis.select(
        "*", driver(1).alias("top_driver_1"), driver(2).alias("top_driver_2"),
        years.select(F.transform("v", lambda r: r.dropFields("none"))).scalar().alias("year_trend"),
        categories.select(F.transform("v", lambda r: r.dropFields("position"))).scalar().alias("category_breakdown"))


# Reference SQL (DuckDB) over the input tables; tests compare the reports with it.

def _obs_sql(select: str) -> str:
    return f"WITH {OBSERVATIONS_CTE} {select}"


_R = sql_round_even
_E = sql_exact_mean

CROP_ANALYSIS_CORE = f"""
  SELECT crop, category, {_E('broker_margin_pct', 2)} AS avg_margin,
         {_R('max(broker_margin_pct)', 2)} AS max_margin,
         {_R('min(broker_margin_pct)', 2)} AS min_margin, count(broker_margin_pct) AS records,
         {_E('arrival_volume', 2)} AS avg_arrival, {_E('market_price', 2)} AS avg_price,
         {_E('msp', 2)} AS avg_msp
  FROM obs GROUP BY crop, category"""

CROP_ANALYSIS_SQL = _obs_sql(f"""
, ca AS ({CROP_ANALYSIS_CORE})
SELECT *, CAST(row_number() OVER (ORDER BY avg_margin DESC NULLS LAST, crop ASC,
                                  category ASC NULLS LAST) AS INTEGER) AS position
FROM ca""")

SEASON_ANALYSIS_SQL = _obs_sql(f"""
SELECT season, category, {_E('broker_margin_pct', 2)} AS avg_margin,
       {_E('market_price', 2)} AS avg_price, {_E('msp', 2)} AS avg_msp,
       count(broker_margin_pct) AS records
FROM obs GROUP BY season, category""")

YEAR_TREND_SQL = _obs_sql(f"""
SELECT year, category, {_E('broker_margin_pct', 2)} AS avg_margin,
       {_E('msp', 2)} AS avg_msp, {_E('market_price', 2)} AS avg_price
FROM obs GROUP BY year, category""")

OVERVIEW_KPIS_SQL = _obs_sql(f"""
SELECT count(*) AS total_records, count(DISTINCT crop) AS total_crops,
       coalesce(list_sort(list_distinct(list(year))), []) AS years_covered,
       {_E('broker_margin_pct', 2)} AS avg_broker_margin,
       {_R('max(broker_margin_pct)', 2)} AS max_broker_margin,
       {_R('min(broker_margin_pct)', 2)} AS min_broker_margin,
       {_R('CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE broker_margin_pct > 0) * 100.0 / count(*) END', 1)}
         AS pct_above_msp,
       arg_min(crop, (-broker_margin_pct, file_name, line_no, season))
         FILTER (WHERE broker_margin_pct IS NOT NULL) AS highest_margin_crop,
       arg_min(crop, (broker_margin_pct, file_name, line_no, season))
         FILTER (WHERE broker_margin_pct IS NOT NULL) AS lowest_margin_crop
FROM obs""")

CATEGORY_BREAKDOWN_SQL = _obs_sql(f"""
, ca AS ({CROP_ANALYSIS_CORE}),
cb AS (
  SELECT coalesce(category, 'Unknown') AS category,
         {_E('coalesce(avg_margin, 0.0)', 2)} AS avg_margin
  FROM ca GROUP BY coalesce(category, 'Unknown'))
SELECT *, CAST(row_number() OVER (ORDER BY avg_margin DESC, category) AS INTEGER) AS position
FROM cb""")

HEATMAP_MEANS_SQL = f"""
, hm AS (
  SELECT crop,
         {_E("CASE WHEN season = 'Kharif' THEN broker_margin_pct END", 2)} AS kharif,
         {_E("CASE WHEN season = 'Rabi' THEN broker_margin_pct END", 2)} AS rabi
  FROM obs WHERE broker_margin_pct IS NOT NULL GROUP BY crop)"""

CROP_SEASON_HEATMAP_SQL = _obs_sql(f"""{HEATMAP_MEANS_SQL}
SELECT crop, coalesce(kharif, 0.0) AS kharif, coalesce(rabi, 0.0) AS rabi
FROM hm""")

HEATMAP_CELLS_CTE = f"""{HEATMAP_MEANS_SQL},
cells AS (
  SELECT crop, 'Kharif' AS season, coalesce(kharif, 0.0) AS margin,
         kharif IS NULL AS filled FROM hm
  UNION ALL
  SELECT crop, 'Rabi', coalesce(rabi, 0.0), rabi IS NULL FROM hm)"""

HEATMAP_CELLS_SQL = _obs_sql(f"{HEATMAP_CELLS_CTE} SELECT * FROM cells")

HEATMAP_EXTREMES_SQL = _obs_sql(f"""{HEATMAP_CELLS_CTE},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY margin DESC, crop, season) AS hi,
            row_number() OVER (ORDER BY margin ASC, crop, season) AS lo
  FROM cells)
SELECT 'highest' AS extreme, crop, season, margin FROM ranked WHERE hi = 1
UNION ALL
SELECT 'lowest', crop, season, margin FROM ranked WHERE lo = 1""")

LOAD_PROFILE_SQL = _obs_sql("""
SELECT year, count(*) AS records, count(DISTINCT crop) AS crops,
       count(DISTINCT category) AS categories, count(DISTINCT season) AS seasons,
       min(broker_margin_pct) AS min_margin, max(broker_margin_pct) AS max_margin,
       min(market_price) AS min_price, max(market_price) AS max_price
FROM obs GROUP BY ROLLUP (year)""")

DIMENSION_CATALOG_SQL = _obs_sql("""
, v AS (
  SELECT DISTINCT 'crop' AS dimension, crop AS value FROM obs WHERE crop IS NOT NULL
  UNION SELECT DISTINCT 'category', category FROM obs WHERE category IS NOT NULL
  UNION SELECT DISTINCT 'season', season FROM obs WHERE season IS NOT NULL
  UNION SELECT DISTINCT 'year', year FROM diesel_prices WHERE year IS NOT NULL)
SELECT dimension, value,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM v""")

MSP_BY_CROP_YEAR_SQL = _obs_sql("""
SELECT crop, year, arg_max(msp, (file_name, line_no, season)) AS msp
FROM obs GROUP BY crop, year""")

MARGIN_BANDS_SQL = _obs_sql(f"""
, b AS (SELECT file_name, line_no, season, {_R('broker_margin_pct', 2)} AS margin2 FROM obs)
SELECT file_name, line_no, season, margin2,
       CASE WHEN margin2 >= 10 THEN 'high' WHEN margin2 >= 0 THEN 'mid'
            WHEN margin2 < 0 THEN 'low' END AS band,
       margin2 >= 0 AS above_msp,
       CASE WHEN margin2 IS NOT NULL THEN
         (CASE WHEN {_R('margin2', 1)} > 0 THEN '+' ELSE '' END) || printf('%.1f', {_R('margin2', 1)}) || '%'
       END AS label
FROM b""")


def price_note_sql(p: str, s: str, m: str) -> str:
    m1 = _R(_R(f"abs({m})", 2), 1)
    return (f"'Price Rs ' || CAST(CAST({_R(p, 0)} AS DECIMAL(38,0)) AS VARCHAR) || ' per quintal is ' "
            f"|| printf('%.1f', {m1}) || '% ' || (CASE WHEN {m} > 0 THEN 'above' ELSE 'below' END) "
            f"|| ' the support price of Rs ' || CAST(CAST({_R(s, 0)} AS DECIMAL(38,0)) AS VARCHAR) "
            f"|| ' per quintal. ' || (CASE WHEN {m} < 0 THEN 'Below support price.' "
            f"ELSE 'At or above support price.' END)")


PRICE_NOTES_SQL = _obs_sql(f"""
SELECT file_name, line_no, season,
       {price_note_sql('market_price', 'msp', 'broker_margin_pct')} AS note
FROM obs WHERE broker_margin_pct IS NOT NULL""")

HEATMAP_MATRIX_SQL = _obs_sql(f"""{HEATMAP_MEANS_SQL},
cells AS (SELECT crop, coalesce(kharif, 0.0) AS k, coalesce(rabi, 0.0) AS r
          FROM hm)
SELECT coalesce(list(crop ORDER BY crop), []) AS crops, ['Kharif', 'Rabi'] AS seasons,
       coalesce(list([k, r] ORDER BY crop), []) AS "values"
FROM cells""")


def _report_counts_sql(names_and_sql: list[tuple[str, str]], with_same: bool) -> str:
    parts = []
    for name, body in names_and_sql:
        same = ", true AS same" if with_same else ""
        parts.append(f"SELECT '{name}' AS report, (SELECT count(*) FROM ({body})) AS rows{same}")
    return " UNION ALL ".join(parts)


# Row counts of the written reports: each equals its report query's row count.
PUBLISH_SUMMARY_REPORTS_SQL = _report_counts_sql(
    [("crop_analysis", CROP_ANALYSIS_SQL), ("season_analysis", SEASON_ANALYSIS_SQL),
     ("year_trend", YEAR_TREND_SQL), ("heatmap_cells", HEATMAP_CELLS_SQL),
     ("overview_kpis", OVERVIEW_KPIS_SQL)], with_same=False)
REPORT_TABLES_JSON_SQL = _report_counts_sql(
    [("crop_analysis", CROP_ANALYSIS_SQL), ("season_analysis", SEASON_ANALYSIS_SQL),
     ("year_trend", YEAR_TREND_SQL), ("heatmap_matrix", HEATMAP_MATRIX_SQL),
     ("overview_kpis", OVERVIEW_KPIS_SQL)], with_same=True)

MARGIN_TREND_BY_CROP_SQL = _obs_sql(f"""
, py AS (
  SELECT crop, year_int, {_E('broker_margin_pct', 2)} AS avg_margin
  FROM obs WHERE broker_margin_pct IS NOT NULL AND year_int IS NOT NULL GROUP BY crop, year_int)
SELECT a.crop, a.year_int, a.avg_margin, {_R('a.avg_margin - b.avg_margin', 2)} AS change
FROM py a LEFT JOIN py b ON a.crop IS NOT DISTINCT FROM b.crop AND b.year_int = a.year_int - 1""")

CONFLICTING_SUPPORT_PRICES_SQL = _obs_sql("""
, ln AS (SELECT DISTINCT file_name, line_no, crop, year_int, msp FROM obs),
p AS (SELECT crop, year_int, msp, count(*) AS n FROM ln GROUP BY crop, year_int, msp),
u AS (SELECT crop, year_int, arg_max(msp, (n, -msp)) AS usual_msp, CAST(sum(n) AS BIGINT) AS lines,
             max(n) AS usual_lines FROM p GROUP BY crop, year_int)
SELECT ln.*, usual_msp, lines, usual_lines
FROM ln JOIN u ON ln.crop = u.crop AND ln.year_int IS NOT DISTINCT FROM u.year_int
WHERE msp <> usual_msp""")

SUPPORT_PRICE_SHORTFALL_SQL = _obs_sql("""
, b AS (SELECT *, CASE WHEN market_price < msp THEN arrival_volume ELSE 0 END AS below FROM obs)
SELECT crop, year_int, sum(arrival_volume) AS arrival_volume, sum(below) AS below_volume,
       100 * sum(below) / sum(arrival_volume) AS below_pct,
       sum((msp - market_price) * below) AS shortfall
FROM b GROUP BY crop, year_int""")
