"""Report lines read as a stream into the observation table.

The lines are a file stream; the manifest and the two lookups are static
tables joined to each micro-batch. A line delivered twice is dropped by
streaming de-duplication on ``(file_name, line_no)``, whose state lives in
RocksDB and the checkpoint, so copies in later batches or after a restart are dropped
too. The Parquet sink is exactly-once: its commit log and the checkpoint's
offsets let a restarted query resume without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropgap import schemas
from cropgap.operators import ingest
from cropgap.operators.lookups import require_unique_keys
from cropgap.session import run_path
from cropgap.sources.tables import read_table
from cropgap.streaming.source import keep_state_on_disk, table_stream


def observations_stream(lines: DataFrame, manifest: DataFrame, categories: DataFrame,
                        diesel: DataFrame) -> DataFrame:
    """The streaming observation rows; the same rules as the batch ingest."""
    require_unique_keys(manifest, categories, diesel)
    listed = lines.join(manifest.select("file_name", "year"), "file_name", "inner")
    # The state only holds keys of lines that can give an observation.
    priced = ingest.priced_lines(listed).dropDuplicates(["file_name", "line_no"])
    return ingest.observations_from(priced, categories, diesel)


def start_ingest(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                 available_now: bool = True, files_per_batch: int | None = 1):
    """Start (or resume) the streaming ingest into ``sink``; returns the running query.

    Sets the session's state store to RocksDB.
    """
    keep_state_on_disk(spark)
    lines = table_stream(spark, folder, "report_lines", files_per_batch)
    obs = observations_stream(lines, read_table(spark, folder, "report_manifest"),
                              read_table(spark, folder, "crop_categories"),
                              read_table(spark, folder, "diesel_prices"))
    writer = (obs.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(sink)


def stream_ingest_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming ingest until the available lines are read; return the sink's table."""
    sink = run_path(spark, folder, "streams", "observations")
    checkpoint = run_path(spark, folder, "streams", "observations_checkpoint")
    query = start_ingest(spark, folder, sink, checkpoint, files_per_batch=None)
    query.awaitTermination()
    return spark.read.schema(schemas.OBSERVATIONS).parquet(sink)
