"""Helpers shared by the corpus operators: reading tables, written intermediates and Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cropgap.session import fresh_path

# Text that one numpy pass works on at a time; its arrays take some twenty times as much memory.
SLICE_BYTES = 6 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps then start from those files: they don't repeat the work, and a
    lost executor costs nothing but a read.
    """
    return written_to(df, name)[0]


def written_to(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """As :func:`written`, with the new folder's path for :func:`remove_written`."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a table that :func:`written_to` made in this run, once nothing reads it any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def column_list(df: DataFrame) -> str:
    """The columns of ``df`` with their types, as a schema text."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text",
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each has about ``most`` bytes of text, or one row."""
    for batch in batches:
        sizes = np.diff(_offsets(batch.column(text)))
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind, len(column) + 1, column.offset * np.dtype(kind).itemsize) \
        if len(column) else np.zeros(1, kind)
