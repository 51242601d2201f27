"""Batch jobs that write their outputs: ingest, quarantine, summary reports and the training run.

Outputs go under the shared work folder and are replaced on every run, never
appended, so a rerun on unchanged input leaves equal outputs. Summary reports are
replaced all at once, by a new version.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cropgap import schemas
from cropgap.operators import ingest, reports
from cropgap.plans import modeling, training
from cropgap.session import run_path
from cropgap.sources import files, versions
from cropgap.sources.report_csv import report_lines
from cropgap.sources.tables import report_inputs

log = logging.getLogger(__name__)


def ingest_season_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Check the lookups, report missing files, write the observation table and return it."""
    return training.observation_table(spark, folder)


def ingest_csv_texts(spark: SparkSession, texts: DataFrame, folder: str) -> DataFrame:
    """Observations from CSV texts ``(file_name, text)``, with the manifest and lookups of a data folder.

    Logs how many listed files have no text.
    """
    tables = report_inputs(spark, folder)
    missing = ingest.count_missing_files(texts, tables.manifest)
    if missing:
        log.warning("%d listed report files have no text", missing)
    return ingest.observations(replace(tables, lines=report_lines(texts)))


def reject_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of listed lines that give no observation, written and read back."""
    path = run_path(spark, folder, "quarantine", "report_lines")
    ingest.reject_report_lines(report_inputs(spark, folder)).write.mode("overwrite").parquet(path)
    return spark.read.schema("file_name string, line_no int, reason string").parquet(path)


def summary_reports(obs: DataFrame) -> dict[str, DataFrame]:
    """The five summary reports of the observations, by name."""
    crops = reports.crop_analysis(obs)
    return {
        "crop_analysis": crops,
        "season_analysis": reports.season_analysis(obs),
        "year_trend": reports.year_trend(obs),
        "heatmap_cells": reports.heatmap_cells(obs),
        "overview_kpis": reports.overview_kpis(obs),
    }


def table_fingerprint(df: DataFrame) -> tuple:
    """Row count and an order-free sum of two row hashes: equal tables give equal fingerprints.

    Computed as one aggregate, so comparing two large tables moves no rows.
    """
    cols = [F.col(c) for c in df.columns]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), *cols).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)), F.sum(h1), F.sum(h2)).first()
    return tuple(row)


def _columns(df: DataFrame) -> list:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def _same(a: DataFrame, b: DataFrame) -> bool:
    """Same column names and types, and the same rows (files read back are all nullable)."""
    return _columns(a) == _columns(b) and table_fingerprint(a) == table_fingerprint(b)


def write_reports(spark: SparkSession, named: dict[str, DataFrame], base: str) -> DataFrame:
    """Write each report as Parquet, read it back, check it and count its rows.

    The reports form a new version under ``base``, which becomes current once all of them are right.
    """
    rows, version = [], versions.new_version()
    for name, report in named.items():
        path = f"{base}/{version}/{name}"
        df = report.checkpoint(eager=True)
        df.write.mode("overwrite").parquet(path)
        back = spark.read.schema(df.schema).parquet(path)
        if not _same(back, df):
            raise RuntimeError(f"report {name} did not read back unchanged")
        rows.append((name, back.count()))
    versions.publish(spark, base, version)
    return spark.createDataFrame(rows, "report string, rows bigint")


def read_report(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A report of the version under ``base`` that is current now; later versions don't disturb its readers."""
    return spark.read.parquet(f"{base}/{versions.current_version(spark, base)}/{name}")


def publish_summary_reports(spark: SparkSession, folder: str) -> DataFrame:
    obs = training.observation_table(spark, folder)
    return write_reports(spark, summary_reports(obs), run_path(spark, folder, "reports", "parquet"))


def json_reports(obs: DataFrame) -> dict[str, DataFrame]:
    heat = reports.crop_season_heatmap(obs)
    return {
        "crop_analysis": reports.crop_analysis(obs),
        "season_analysis": reports.season_analysis(obs),
        "year_trend": reports.year_trend(obs),
        "heatmap_matrix": reports.heatmap_matrix(heat),
        "overview_kpis": reports.overview_kpis(obs),
    }


def report_tables_json(spark: SparkSession, folder: str) -> DataFrame:
    """Write each report as JSON Lines and read it back with its declared schema."""
    obs = training.observation_table(spark, folder)
    base = run_path(spark, folder, "reports", "json")
    out = []
    for name, df in json_reports(obs).items():
        written = spark.read.schema(df.schema).parquet(_materialise(spark, df, f"{base}/{name}.src"))
        files.write_json_lines(written, f"{base}/{name}")
        back = files.read_json_lines(spark, f"{base}/{name}", StructType(df.schema.fields))
        same = _same(back, written)
        out.append((name, back.count(), bool(same)))
    return spark.createDataFrame(out, "report string, rows bigint, same boolean")


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> str:
    df.write.mode("overwrite").parquet(path)
    return path


def run_training_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole run: observations, features, models, scoring, explanations and reports.

    Reads the input tables once (the observation table is written and every
    later step reads it) and returns the scored table.
    """
    training.prepare(spark, folder)
    modeling.train_price_models(spark, folder)
    scored = modeling.score_observations(spark, folder)
    modeling.explain_price_model(spark, folder)
    publish_summary_reports(spark, folder)
    return scored.select(*schemas.SCORED.fieldNames())
