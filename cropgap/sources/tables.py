"""Reading the input tables of one data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cropgap import schemas

TABLE_SCHEMAS = {
    "report_lines": schemas.REPORT_LINES,
    "report_manifest": schemas.REPORT_MANIFEST,
    "crop_categories": schemas.CROP_CATEGORIES,
    "diesel_prices": schemas.DIESEL_PRICES,
    "price_requests": schemas.PRICE_REQUESTS,
    "explorer_requests": schemas.EXPLORER_REQUESTS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class ReportInputs:
    """The four tables that the observation table is built from."""

    lines: DataFrame
    manifest: DataFrame
    categories: DataFrame
    diesel: DataFrame


def report_inputs(spark: SparkSession, folder: str) -> ReportInputs:
    return ReportInputs(
        lines=read_table(spark, folder, "report_lines"),
        manifest=read_table(spark, folder, "report_manifest"),
        categories=read_table(spark, folder, "crop_categories"),
        diesel=read_table(spark, folder, "diesel_prices"),
    )
