"""Summary reports kept up to date while report lines arrive.

Each micro-batch is summed, added to the sums of the version before it, and written
as the next version with its reports. A version is named by its batch, so a batch
that is repeated after a stop counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropgap.operators.report_sums import CELL, add_sums, cell_sums, reports_from_sums
from cropgap.session import run_path
from cropgap.sources.tables import read_table
from cropgap.sources.versions import current_version, publish
from cropgap.streaming.ingest_stream import observations_stream
from cropgap.streaming.source import keep_state_on_disk, table_stream

REPORT_SCHEMA = ("report string, label string, category string, observations bigint, "
                 "avg_margin double, avg_price double, avg_msp double")


def start_reports(spark: SparkSession, folder: str, out: str, checkpoint: str, available_now: bool = True,
                  files_per_batch: int | None = 1):
    """Start (or resume) the reports of a folder's lines in ``out``; returns the running query.

    Sets the session's state store to RocksDB.
    """
    keep_state_on_disk(spark)
    obs = observations_stream(table_stream(spark, folder, "report_lines", files_per_batch), *(read_table(spark, folder, name) for name in (
        "report_manifest", "crop_categories", "diesel_prices")))

    def update(batch: DataFrame, number: int) -> None:
        version, before = f"{number:012d}", current_version(spark, out)
        if before is not None and before >= version:
            # Published before the stop; reading the batch brings its de-duplication state up to date.
            batch.write.format("noop").mode("overwrite").save()
            return
        cells = cell_sums(batch)
        if before is not None:
            stored = batch.sparkSession.read.schema(cells.schema).parquet(f"{out}/{before}/sums")
            cells = add_sums(stored.unionByName(cells), CELL)
        path = f"{out}/{version}"
        cells.write.mode("overwrite").parquet(f"{path}/sums")
        stored = batch.sparkSession.read.schema(cells.schema).parquet(f"{path}/sums")
        reports_from_sums(stored).write.mode("overwrite").parquet(f"{path}/reports")
        publish(spark, out, version)

    writer = obs.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_reports(spark: SparkSession, out: str) -> DataFrame:
    """The current reports in ``out``; no rows before the first batch."""
    version = current_version(spark, out)
    if version is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{out}/{version}/reports")


def stream_summary_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The crop, season and year reports after all lines at hand were read as a stream."""
    out = run_path(spark, folder, "streams", "reports")
    start_reports(spark, folder, out, run_path(spark, folder, "streams", "reports_checkpoint"),
                  files_per_batch=None).awaitTermination()
    return read_reports(spark, out)
