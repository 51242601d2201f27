"""Lookup tables: key checks and size-checked broadcast joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast only when it has at most this many rows; larger ones
# take a shuffle join, where adaptive execution splits skewed keys.
BROADCAST_MAX_ROWS = 2_000_000


class DuplicateLookupKeys(ValueError):
    """A lookup table has a key on more than one row, so a join would multiply rows."""


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after checking its size; otherwise leave the join to the planner.

    The check reads at most ``max_rows + 1`` rows, so it costs little for a
    small table and stops early for a large one.
    """
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df


def join_lookup(df: DataFrame, lookup: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Many-to-one join of ``df`` to a lookup whose keys are unique."""
    return df.join(broadcast_if_small(lookup, max_rows), on, how)


def duplicate_keys(table: DataFrame, name: str, key: str) -> DataFrame:
    """Rows ``(lookup, key, rows)`` for each key value found on more than one row.

    A null key counts as a value. The count is a partial-then-final
    aggregate, so a hot key costs one row per map task in the shuffle.
    """
    return (table.groupBy(F.col(key).alias("key")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("lookup"), F.col("key").cast("string").alias("key"), "rows"))


def check_lookup_keys(manifest: DataFrame, categories: DataFrame, diesel: DataFrame) -> DataFrame:
    """Duplicate keys of the manifest, the crop categories and the diesel prices, as one table."""
    return (duplicate_keys(manifest, "report_manifest", "file_name")
            .unionByName(duplicate_keys(categories, "crop_categories", "crop"))
            .unionByName(duplicate_keys(diesel, "diesel_prices", "year")))


def require_unique_keys(manifest: DataFrame, categories: DataFrame, diesel: DataFrame) -> None:
    """Raise :class:`DuplicateLookupKeys` when any lookup has a repeated key."""
    dups = check_lookup_keys(manifest, categories, diesel).limit(20).collect()
    if dups:
        shown = ", ".join(f"{r['lookup']}[{r['key']!r}] x{r['rows']}" for r in dups)
        raise DuplicateLookupKeys(f"lookup keys are not unique: {shown}")
