"""Interleaving sources to target weights by release times and deadlines.

A source's documents are cut into blocks, and each slot of the mix takes one block.
In an ideal mix all sources are read at once, each at the speed of its weight, until
they run out. That gives every block a window: the slots from the one in which the
ideal mix begins the block to the one in which it ends it. Slots are filled in turn,
each with the block of the earliest deadline among those released. The ideal mix
shows that all windows can be kept, so this order keeps them, and every source stays
less than one block from its weight at every slot, however large it is.

Only block numbers go through that sequence, one for each ``block_rows`` documents,
in one task with a bounded part of them in memory. Documents find their blocks by
hashes in parallel.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropgap.llm.common import read_corpus_table, written

# Documents whose hashes are sorted together, on average.
BUCKET_ROWS = 8192
# Tables of so many blocks are sent to every task.
SMALL = 200_000
# Slots that are filled from one set of arrays.
STEP = 1 << 18
# Rounding errors of places in the mix are smaller.
SLACK = 1e-6


def run_out_places(blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Times at which sources run out, from 0, and how many blocks the ideal mix has given by then."""
    times = blocks / weights
    order = np.argsort(times, kind="stable")
    going = np.append(np.cumsum(weights[order][::-1])[::-1][1:], 0.0)[:len(order)]
    return np.append(0.0, times[order]), np.append(0.0, np.cumsum(blocks[order]) + times[order] * going)


def fill_slots(blocks: np.ndarray, weights: np.ndarray, step: int = STEP) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """``(sources, block numbers, first slot)`` of consecutive slots, for sources with so many blocks and weights above 0."""
    times, places = run_out_places(blocks, weights)
    total, many, slot = int(blocks.sum()), len(blocks), 0
    begun, given, waiting = np.zeros(many, np.int64), [0] * many, []
    while slot < total:
        stop = min(slot + step, total)
        # Blocks that the ideal mix begins before the place ``stop``.
        upto = blocks if stop == total else np.clip(np.ceil(np.interp(stop, places, times) * weights).astype(np.int64), begun, blocks)
        new = upto - begun
        source = np.repeat(np.arange(many), new)
        block = np.arange(len(source)) + np.repeat(begun - np.cumsum(new) + new, new)
        release = np.floor(np.interp(block / weights[source], times, places) + SLACK).astype(np.int64)
        deadline = np.ceil(np.interp((block + 1) / weights[source], times, places) - SLACK).astype(np.int64)
        order = np.argsort(release, kind="stable")
        released, keys, begun = release[order].tolist(), (deadline * many + source)[order].tolist(), upto
        taken, numbers, i = [], [], 0
        for now in range(slot, stop):
            while i < len(keys) and (released[i] <= now or not waiting):
                heapq.heappush(waiting, keys[i])
                i += 1
            s = heapq.heappop(waiting) % many
            taken.append(s)
            numbers.append(given[s])
            given[s] += 1
        for key in keys[i:]:  # released with the next slot
            heapq.heappush(waiting, key)
        yield np.array(taken), np.array(numbers), slot
        slot = stop


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = [b for b in batches if b.num_rows]
    if batches:
        table = pa.Table.from_batches(batches).sort_by("mix_source")
        names = table.column("mix_source").combine_chunks()
        for sources, numbers, first in fill_slots(table.column("blocks").to_numpy(), table.column("w").to_numpy()):
            yield pa.record_batch({"mix_source": names.take(pa.array(sources)), "block": pa.array(numbers, pa.int64()),
                                   "slot": pa.array(np.arange(first, first + len(sources)), pa.int64())})


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 100) -> DataFrame:
    """``docs`` with ``block``, its number within the source, and ``slot``: the order by ``slot`` follows the weights.

    Sources without a weight get the square root of their number of rows, which
    lifts small sources; one of weight 0 comes last. A null source is one with an empty
    name. A block has ``block_rows`` documents, the last of a source the rest; rows with
    equal ids stay together and count as one. Input columns named ``block`` or ``slot``
    are replaced, all others are kept (names that start with ``mix_`` are for helpers). No row is dropped or repeated.
    """
    docs = docs.drop("block", "slot")
    spark, source = docs.sparkSession, F.coalesce(F.col("source").cast("string"), F.lit(""))
    given = spark.createDataFrame([(s, float(w)) for s, w in (weights or {}).items()], "mix_source string, given double")
    sources = written(
        docs.groupBy(source.alias("mix_source")).agg(F.count("*").alias("n")).join(F.broadcast(given), "mix_source", "left")
        .select("mix_source", F.greatest(F.coalesce("given", F.sqrt("n")), F.lit(1e-9)).alias("w"),
                F.ceil(F.col("n") / BUCKET_ROWS).alias("mix_buckets"), "n"), "mix-sources")
    size = sources.agg(F.count("*").alias("sources"), F.sum("n").alias("n")).first()
    sent = F.broadcast if size["sources"] + (size["n"] or 0) / block_rows <= SMALL else lambda table: table
    names = sources.select("mix_source", "mix_buckets")

    def hashed(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("mix_source", source).withColumn("mix_hash", F.xxhash64("doc_id", "mix_source"))
        return rows.join(sent(names), "mix_source").withColumn("mix_bucket", F.pmod("mix_hash", "mix_buckets"))

    # A source's documents are numbered by bucket, then hash.
    buckets = written(hashed(docs.select("doc_id", "source")).groupBy("mix_source", "mix_bucket")
                      .agg(F.sort_array(F.collect_set("mix_hash")).alias("hashes")).withColumn("size", F.size("hashes")), "mix-hashes")
    before = Window.partitionBy("mix_source").orderBy("mix_bucket")
    starts = buckets.select("mix_source", "mix_bucket", (F.sum("size").over(before) - F.col("size")).alias("start"))
    counts = buckets.groupBy("mix_source").agg(F.ceil(F.sum("size") / block_rows).alias("blocks"))
    slots = written(counts.join(sources, "mix_source").select("mix_source", "w", "blocks").repartition(1)
                    .mapInArrow(_slots, "mix_source string, block long, slot long"), "mix-slots")
    # Each bucket lists the hashes at which its blocks start.
    number = lambda i: F.col("start") + i
    cuts = F.filter(F.transform("hashes", lambda h, i: F.when((i == 0) | (number(i) % block_rows == 0), F.struct(
        F.when(i == 0, F.lit(-2 ** 63)).otherwise(h).alias("from"), F.floor(number(i) / block_rows).alias("block")))), lambda c: c.isNotNull())
    cuts = buckets.join(starts, ["mix_source", "mix_bucket"]).select("mix_source", "mix_bucket", F.inline(cuts))
    cuts = written(cuts.join(slots, ["mix_source", "block"]).groupBy("mix_source", "mix_bucket")
                   .agg(F.sort_array(F.collect_list(F.struct("from", "block", "slot"))).alias("mix_cuts")), "mix-cuts")
    own = F.element_at(F.filter("mix_cuts", lambda c: c["from"] <= F.col("mix_hash")), -1)
    return (hashed(docs).join(sent(cuts), ["mix_source", "mix_bucket"]).withColumn("mix_own", own)
            .select(*docs.columns, F.col("mix_own.block").alias("block"), F.col("mix_own.slot").alias("slot")))


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows sorted by slot, so that files written from them are read in that order."""
    return mixed.orderBy("slot", F.xxhash64("doc_id"), "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in the mix of all sources."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "source")
    return in_mixed_order(mix_sources(docs))
