"""Entry points for ingest and the summary reports, each taking (spark, data folder).

Each function returns its result DataFrame without collecting it. Reports
read the observation table, which is ingested and written once per session
and folder; the ingest checks themselves read the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropgap.operators import ingest, lookups, reports
from cropgap.plans.training import observation_table
from cropgap.sources.tables import report_inputs


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """The observation table, computed from the raw tables (nothing written)."""
    return ingest.observations(report_inputs(spark, folder))


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    return observation_table(spark, folder)


def clean_numeric_cells(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.clean_numeric_cells(report_inputs(spark, folder).lines)


def reject_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.reject_report_lines(report_inputs(spark, folder))


def missing_report_files(spark: SparkSession, folder: str) -> DataFrame:
    inp = report_inputs(spark, folder)
    return ingest.missing_report_files(inp.lines, inp.manifest)


def check_lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    inp = report_inputs(spark, folder)
    return lookups.check_lookup_keys(inp.manifest, inp.categories, inp.diesel)


def crop_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.crop_analysis(_obs(spark, folder))


def season_analysis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.season_analysis(_obs(spark, folder))


def year_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_trend(_obs(spark, folder))


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overview_kpis(_obs(spark, folder))


def category_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_breakdown(reports.crop_analysis(_obs(spark, folder)))


def crop_season_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.crop_season_heatmap(_obs(spark, folder))


def heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    return reports.heatmap_cells(_obs(spark, folder))


def heatmap_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.heatmap_extremes(reports.heatmap_cells(_obs(spark, folder)))


def heatmap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.heatmap_matrix(reports.crop_season_heatmap(_obs(spark, folder)))


def load_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.load_profile(_obs(spark, folder))


def dimension_catalog(spark: SparkSession, folder: str) -> DataFrame:
    inp = report_inputs(spark, folder)
    return reports.dimension_catalog(_obs(spark, folder), inp.diesel, inp.categories)


def msp_by_crop_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.msp_by_crop_year(_obs(spark, folder))


def margin_bands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.margin_bands(_obs(spark, folder))


def price_notes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_notes(_obs(spark, folder))


def report_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.report_quality_by_file(report_inputs(spark, folder))


def support_prices_by_crop(spark: SparkSession, folder: str) -> DataFrame:
    return reports.support_prices_by_crop(msp_by_crop_year(spark, folder))


def conflicting_support_prices(spark: SparkSession, folder: str) -> DataFrame:
    return reports.conflicting_support_prices(_obs(spark, folder))


def support_price_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    return reports.support_price_shortfall(_obs(spark, folder))


def margin_trend_by_crop(spark: SparkSession, folder: str) -> DataFrame:
    return reports.margin_trend_by_crop(_obs(spark, folder))


def year_trend_wide(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_trend_wide(reports.year_trend(_obs(spark, folder)))
