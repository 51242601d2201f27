"""Distributed ranking: positions in a total order without an unpartitioned window.

A window with no ``partitionBy`` (or one whose group can be huge) moves every
row of the group into a single task. Instead the rows are range-partitioned
and sorted by Spark, each row takes its index within its sorted partition,
and the partition offsets come from one small count per partition: the
classic zip-with-index, expressed with DataFrame operations. The indexed
rows are checkpointed to the shared checkpoint folder so that the offsets
and the rows agree even if a task is retried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropgap.operators.lookups import broadcast_if_small
from cropgap.session import work_dir

_PID, _IDX, _OFF, _G = "__pid", "__idx", "__off", "__g"

# Inputs with at most this many rows (checked before ranking) are ranked with
# an ordinary window: the group that lands in one task is then bounded.
SMALL_ROWS = 200_000


def _as_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_index(df: DataFrame, order: list) -> DataFrame:
    """Add ``__g``: the 0-based position of each row in ``order``, which must be total."""
    work_dir(df.sparkSession)
    pinned = (df.orderBy(*_as_cols(order))
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_IDX, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    counts = pinned.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: an unpartitioned window over a few thousand rows at most.
    offsets = counts.select(
        _PID, F.coalesce(F.sum("__n").over(
            Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias(_OFF))
    local = F.col(_IDX) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (pinned.join(F.broadcast(offsets), _PID)
            .withColumn(_G, F.col(_OFF) + local)
            .drop(_PID, _IDX, _OFF))


def rank_rows(df: DataFrame, order: list, by: list[str] | None = None,
              name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column: the row's position in ``order`` within its ``by`` group.

    ``order`` must break every tie, so positions are distinct within a group.
    """
    by = list(by or [])
    work_dir(df.sparkSession)
    df = df.checkpoint(eager=True)
    if df.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS:
        w = Window.partitionBy(*by).orderBy(*_as_cols(order)) if by \
            else Window.orderBy(*_as_cols(order))
        return df.withColumn(name, F.row_number().over(w).cast("int"))
    indexed = global_index(df, [*by, *order])
    if not by:
        return indexed.withColumn(name, (F.col(_G) + 1).cast("int")).drop(_G)
    starts = indexed.groupBy(*by).agg(F.min(_G).alias("__start"))
    joined = indexed.join(broadcast_if_small(starts), by, "left")
    return (joined.withColumn(name, (F.col(_G) - F.col("__start") + 1).cast("int"))
            .drop(_G, "__start"))
