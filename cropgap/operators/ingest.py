"""Ingest: raw seasonal report lines into the long observation table.

The whole path from scan to observations is narrow except for one shuffle of
parsed lines by ``file_name``. It serves both steps that need it: repeated
deliveries of a line are dropped, and each file's year comes from the manifest. The two fixed lookups are
broadcast after a size check, so the hot crop (about a tenth of all lines)
never lands in one shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropgap import schemas
from cropgap.functions.numbers import (parse_report_number, price_deviation, sql_report_number,
                                       sql_strip, strip_space,
                                       year_int)
from cropgap.operators.lookups import join_lookup, require_unique_keys
from cropgap.sources.tables import ReportInputs

HEADER_CROP = "Commodity"


def unique_lines(lines: DataFrame) -> DataFrame:
    """Each ``(file_name, line_no)`` once; repeated deliveries of a file are exact copies."""
    return lines.dropDuplicates(["file_name", "line_no"])


def listed_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines of files that the manifest lists, each once, tagged with the manifest's year label."""
    return unique_lines(_with_year(lines, manifest))


def _with_year(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    return lines.join(manifest.select("file_name", "year"), "file_name", "inner")


def clean_numeric_cells(lines: DataFrame) -> DataFrame:
    """The five numeric cells of every line parsed to doubles; markers and junk become null."""
    return unique_lines(lines).select(
        "file_name", "line_no",
        *[parse_report_number(c).alias(f"{c}_value") for c in schemas.NUMERIC_CELLS])


def _parsed_lines(listed: DataFrame) -> DataFrame:
    """Lines with trimmed labels and parsed numbers, the raw crop kept for rejection and the year if they have one."""
    return listed.select(
        "file_name", "line_no", *[c for c in listed.columns if c == "year"], F.col("crop").alias("raw_crop"),
        strip_space("crop").alias("crop"), strip_space("category").alias("raw_category"),
        *[parse_report_number(c).alias(c) for c in schemas.NUMERIC_CELLS])


def _is_data_line() -> F.Column:
    return F.col("raw_crop").isNotNull() & (F.col("raw_crop") != F.lit(HEADER_CROP))


def _season_present(price: str, arrival: str) -> F.Column:
    return F.col(price).isNotNull() & F.coalesce(F.col(arrival) > 0, F.lit(False))


def unpivot_seasons(wide: DataFrame) -> DataFrame:
    """One row per line and season that has a price and an arrival above zero."""
    seasons = F.array(*[
        F.struct(F.lit(name).alias("season"), F.col(p).alias("market_price"),
                 F.col(a).alias("arrival_volume"))
        for name, p, a in schemas.SEASONS])
    return (wide.select("file_name", "line_no", "year", "crop", "raw_category", "msp",
                        F.inline(seasons))
            .where(F.col("market_price").isNotNull() & (F.col("arrival_volume") > 0)))


def priced_lines(listed: DataFrame) -> DataFrame:
    """The parsed lines that name a crop and its support price."""
    return _parsed_lines(listed).where(_is_data_line() & F.col("msp").isNotNull())


def observations_from(priced: DataFrame, categories: DataFrame, diesel: DataFrame) -> DataFrame:
    """Observation rows from de-duplicated :func:`priced_lines` (see :func:`observations`)."""
    long = unpivot_seasons(priced)
    cats = categories.select("crop", F.col("category").alias("canonical_category"))
    long = join_lookup(long, cats, "crop")
    long = join_lookup(long, diesel.select("year", "diesel_price"), "year")
    return long.select(
        "file_name", "line_no", "year", "crop",
        F.coalesce("canonical_category", "raw_category").alias("category"),
        "season", "msp", "market_price", "arrival_volume", "diesel_price",
        price_deviation("market_price", "msp").alias("broker_margin_pct"),
        year_int("year").alias("year_int"))


def observations(inputs: ReportInputs, check_keys: bool = True) -> DataFrame:
    """The long observation table, one row per listed line and season.

    Lines of unlisted files, stray headers and lines without a crop or MSP
    are dropped; a season needs a price and an arrival above zero. The
    category comes from the canonical lookup, else from the file; the diesel
    price comes from the year lookup. ``broker_margin_pct`` is the percent
    gap between market price and MSP, null when MSP is zero.
    """
    if check_keys:
        require_unique_keys(inputs.manifest, inputs.categories, inputs.diesel)
    # Copies of a line are exact, so lines are parsed and filtered before copies are dropped: only
    # what is kept is shuffled. Copies are few, so nothing is sorted to find them before the shuffle.
    priced = priced_lines(inputs.lines).drop("raw_crop").repartition("file_name")
    return observations_from(_with_year(unique_lines(priced), inputs.manifest), inputs.categories, inputs.diesel)


def reject_report_lines(inputs: ReportInputs) -> DataFrame:
    """Listed lines that give no observation, each with the first reason that applies."""
    p = _parsed_lines(listed_lines(inputs.lines, inputs.manifest))
    any_season = F.lit(False)
    for _, price, arrival in schemas.SEASONS:
        any_season = any_season | _season_present(price, arrival)
    reason = (F.when(F.col("raw_crop").isNull(), F.lit("no_crop"))
              .when(F.col("raw_crop") == F.lit(HEADER_CROP), F.lit("header"))
              .when(F.col("msp").isNull(), F.lit("no_msp"))
              .when(~any_season, F.lit("no_season")))
    return (p.select("file_name", "line_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def count_missing_files(lines: DataFrame, manifest: DataFrame) -> int:
    """How many listed files have no lines; reads only the file-name column of the lines."""
    arrived = lines.select("file_name").distinct()
    return manifest.select("file_name").join(arrived, "file_name", "left_anti").count()


def missing_report_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Listed files with no lines ('missing') and files with lines that are not listed ('unlisted').

    Lines are first reduced to one row per file (a partial aggregate), so the
    full outer join to the manifest shuffles one row per file on each side.
    """
    per_file = lines.groupBy("file_name").agg(F.count_distinct("line_no").alias("n_lines"))
    joined = manifest.select("file_name", "year").join(per_file, "file_name", "full_outer")
    problem = (F.when(F.col("n_lines").isNull(), F.lit("missing"))
               .when(F.col("year").isNull(), F.lit("unlisted")))
    return (joined.select(
        "file_name", problem.alias("problem"),
        F.when(F.col("n_lines").isNull(), F.col("year")).alias("year"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("lines"))
        .where(F.col("problem").isNotNull()))


def report_quality_by_file(inputs: ReportInputs) -> DataFrame:
    """Per listed file with lines: lines read, lines rejected by reason, observations produced.

    One aggregate over the listed lines, each line classified on its own, so a
    source that delivers broken reports stands out without any join.
    """
    p = _parsed_lines(listed_lines(inputs.lines, inputs.manifest))
    present = [_season_present(price, arrival).cast("int") for _, price, arrival in schemas.SEASONS]
    seasons = present[0] + present[1]
    reason = (F.when(F.col("raw_crop").isNull(), F.lit("no_crop"))
              .when(F.col("raw_crop") == F.lit(HEADER_CROP), F.lit("header"))
              .when(F.col("msp").isNull(), F.lit("no_msp"))
              .when(seasons == 0, F.lit("no_season")))
    lines = p.select("file_name", "year", reason.alias("reason"),
                     F.when(reason.isNull(), seasons).otherwise(F.lit(0)).alias("obs"))
    return lines.groupBy("file_name", "year").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("reason") == F.lit(r)).alias(r)
          for r in ["no_crop", "header", "no_msp", "no_season"]],
        F.sum("obs").cast("bigint").alias("observations"))


# Reference SQL (DuckDB, over the input tables as views of the same names).
# Tests compare the operators above with these statements.

def _sql_num(c: str) -> str:
    return sql_report_number(c)


LISTED_LINES_SQL = """
listed AS (
  SELECT DISTINCT ON (l.file_name, l.line_no) l.*, m.year
  FROM report_lines l JOIN report_manifest m USING (file_name)
)"""

PARSED_LINES_SQL = f"""
parsed AS (
  SELECT file_name, line_no, year, crop AS raw_crop, {sql_strip('crop')} AS crop,
         {sql_strip('category')} AS raw_category,
         {_sql_num('msp')} AS msp, {_sql_num('kharif_price')} AS kharif_price,
         {_sql_num('kharif_arrival')} AS kharif_arrival, {_sql_num('rabi_price')} AS rabi_price,
         {_sql_num('rabi_arrival')} AS rabi_arrival
  FROM listed
)"""

OBSERVATIONS_CTE = f"""{LISTED_LINES_SQL},{PARSED_LINES_SQL},
wide AS (
  SELECT * FROM parsed
  WHERE raw_crop IS NOT NULL AND raw_crop <> 'Commodity' AND msp IS NOT NULL
), long_rows AS (
  SELECT file_name, line_no, year, crop, raw_category, 'Kharif' AS season, msp,
         kharif_price AS market_price, kharif_arrival AS arrival_volume FROM wide
  UNION ALL
  SELECT file_name, line_no, year, crop, raw_category, 'Rabi' AS season, msp,
         rabi_price AS market_price, rabi_arrival AS arrival_volume FROM wide
), obs AS (
  SELECT o.file_name, o.line_no, o.year, o.crop, coalesce(c.category, o.raw_category) AS category,
         o.season, o.msp, o.market_price, o.arrival_volume, d.diesel_price,
         CASE WHEN o.msp = 0 THEN NULL ELSE (o.market_price - o.msp) / o.msp * 100.0 END
           AS broker_margin_pct,
         TRY_CAST(split_part(o.year, '-', 1) AS INTEGER) AS year_int
  FROM long_rows o
  LEFT JOIN crop_categories c ON c.crop = o.crop
  LEFT JOIN diesel_prices d ON d.year = o.year
  WHERE o.market_price IS NOT NULL AND o.arrival_volume > 0
)"""

OBSERVATIONS_SQL = f"WITH {OBSERVATIONS_CTE} SELECT * FROM obs"

CLEAN_NUMERIC_CELLS_SQL = f"""
SELECT file_name, line_no, {_sql_num('msp')} AS msp_value,
       {_sql_num('kharif_price')} AS kharif_price_value,
       {_sql_num('kharif_arrival')} AS kharif_arrival_value,
       {_sql_num('rabi_price')} AS rabi_price_value, {_sql_num('rabi_arrival')} AS rabi_arrival_value
FROM (SELECT DISTINCT ON (file_name, line_no) * FROM report_lines)"""

REJECT_REPORT_LINES_SQL = f"""
WITH {LISTED_LINES_SQL},{PARSED_LINES_SQL}, r AS (
  SELECT file_name, line_no,
    CASE WHEN raw_crop IS NULL THEN 'no_crop'
         WHEN raw_crop = 'Commodity' THEN 'header'
         WHEN msp IS NULL THEN 'no_msp'
         WHEN NOT ((kharif_price IS NOT NULL AND coalesce(kharif_arrival > 0, false))
                OR (rabi_price IS NOT NULL AND coalesce(rabi_arrival > 0, false))) THEN 'no_season'
    END AS reason
  FROM parsed)
SELECT * FROM r WHERE reason IS NOT NULL"""

MISSING_REPORT_FILES_SQL = """
WITH per_file AS (
  SELECT file_name, count(DISTINCT line_no) AS n FROM report_lines GROUP BY file_name
)
SELECT m.file_name, 'missing' AS problem, m.year, CAST(0 AS BIGINT) AS lines
FROM report_manifest m WHERE m.file_name NOT IN (SELECT file_name FROM per_file)
UNION ALL
SELECT p.file_name, 'unlisted', NULL, p.n FROM per_file p
WHERE p.file_name NOT IN (SELECT file_name FROM report_manifest)"""

CHECK_LOOKUP_KEYS_SQL = """
SELECT 'report_manifest' AS lookup, file_name AS key, count(*) AS rows FROM report_manifest
GROUP BY file_name HAVING count(*) > 1
UNION ALL
SELECT 'crop_categories', crop, count(*) FROM crop_categories GROUP BY crop HAVING count(*) > 1
UNION ALL
SELECT 'diesel_prices', year, count(*) FROM diesel_prices GROUP BY year HAVING count(*) > 1"""

REPORT_QUALITY_BY_FILE_SQL = f"""
WITH {LISTED_LINES_SQL},{PARSED_LINES_SQL}, c AS (
  SELECT file_name, year,
    CASE WHEN raw_crop IS NULL THEN 'no_crop'
         WHEN raw_crop = 'Commodity' THEN 'header'
         WHEN msp IS NULL THEN 'no_msp'
         WHEN NOT ((kharif_price IS NOT NULL AND coalesce(kharif_arrival > 0, false))
                OR (rabi_price IS NOT NULL AND coalesce(rabi_arrival > 0, false))) THEN 'no_season'
    END AS reason,
    CAST(kharif_price IS NOT NULL AND coalesce(kharif_arrival > 0, false) AS INTEGER)
      + CAST(rabi_price IS NOT NULL AND coalesce(rabi_arrival > 0, false) AS INTEGER) AS seasons
  FROM parsed)
SELECT file_name, year, count(*) AS lines,
       count(*) FILTER (WHERE reason = 'no_crop') AS no_crop,
       count(*) FILTER (WHERE reason = 'header') AS header,
       count(*) FILTER (WHERE reason = 'no_msp') AS no_msp,
       count(*) FILTER (WHERE reason = 'no_season') AS no_season,
       CAST(sum(CASE WHEN reason IS NULL THEN seasons ELSE 0 END) AS BIGINT) AS observations
FROM c GROUP BY file_name, year"""
