"""What the streaming jobs share: tables read as file streams, and state kept on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropgap.sources.tables import TABLE_SCHEMAS

# Every micro-batch saves all partitions of the state, whatever its size. So batches are cut
# by bytes: their number follows the amount of data, not the number of files.
BATCH_BYTES = 256 << 20
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of a data folder as a file stream; a batch takes ``BATCH_BYTES`` of files unless their number is given."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(TABLE_SCHEMAS[name]).option(*limit).parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def keep_state_on_disk(spark: SparkSession) -> None:
    """State of the session's new streams goes to RocksDB and is saved as changes, so that it may outgrow memory."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
