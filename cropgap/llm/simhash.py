"""Near-duplicate groups from SimHash fingerprints, found exactly within a bit distance.

Each text gets a 64-bit fingerprint: a bit is set when more than half of its
word shingles' hashes have it set. Fingerprints that differ in at most
``distance`` bits are linked, and documents connected by links form a group.

Links are found with the generalised pigeonhole principle. The 64 bits are
dealt into parts, correlated bits together, and part ``i`` gets a threshold
``t_i`` with ``sum(t_i + 1) = distance + 1``: two linked fingerprints then agree
within ``t_i`` bits on at least one part. The thresholds come from a dynamic
program over estimated candidate counts; they change the cost, never the
result. Each distinct fingerprint probes the keys near its own in every part,
and all candidates are verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropgap.llm.common import read_corpus_table, written

# Fingerprints of one key that are compared in one go; larger groups are split into blocks of this many.
BLOCK = 4096
# Fingerprints, at most, from which the cost of thresholds is estimated.
PLAN_SAMPLE = 1024
SEED = 42


def text_fingerprint(text: bytes | None, words: int = 4) -> int:
    """SimHash of a UTF-8 text's shingles of ``words`` words, repeats included.

    Only A-Z are lower-cased and only ASCII white space parts words. A text
    with fewer words is one shingle; a null text or one without words gives 0.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    size = min(words, len(parts))
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = np.concatenate([[0], ends[:-1]])[:len(parts) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[size - 1:] - 1).tolist())], "<u8")
    ones = np.zeros(64, np.int64)
    for lo in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[lo:lo + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``(doc_id, fingerprint)`` of each row, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            prints = np.fromiter((text_fingerprint(t.as_py(), words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long")


def part_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """The 64 bit positions in ``parts`` lists of about equal length, correlated bits together."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(0) if len(bits) else 0
    scale = np.sqrt((bits ** 2).sum(0)) + 1e-9
    near = np.abs(bits.T @ bits / scale / scale[:, None])
    left, groups = list(range(64)), []
    for i in range(parts):
        group = [left.pop(0)]
        while len(group) < (64 - sum(map(len, groups))) // (parts - i):
            best = max(left, key=lambda b: near[b, group].sum())
            left.remove(best)
            group.append(best)
        groups.append(group)
    return groups


def plan_parts(sample: np.ndarray, total: int, distance: int) -> list[tuple[list[int], int]]:
    """Bit groups and thresholds with the least estimated work: ``[(bits, threshold), ...]``.

    ``sample`` holds some fingerprints of ``total``. The work of a part is its
    probes plus the candidate pairs they meet, scaled from the sample's pairs.
    Parts without a budget are left out.
    """
    best = (np.inf, [])
    sample = sample[:PLAN_SAMPLE]
    pairs = len(sample) * (len(sample) - 1) / 2
    for parts in range(2, distance + 2):
        groups = part_bits(sample, parts)
        cost = np.zeros((parts, distance + 2))
        for i, bits in enumerate(groups):
            mask = np.uint64(sum(1 << b for b in bits))
            close = np.zeros(65)
            for lo in range(0, len(sample), 256):
                apart = np.bitwise_count((sample[lo:lo + 256, None] ^ sample[None, :]) & mask)
                close += np.bincount(apart.ravel(), minlength=65)
            close[0] -= len(sample)
            for t in range(distance + 1):
                ball = sum(comb(len(bits), k) for k in range(t + 1))
                # Random collisions below what the sample can resolve still count.
                share = max(close[:t + 1].sum() / 2 / pairs if pairs else 0, ball / 2.0 ** len(bits))
                cost[i, t + 1] = 20 * total * ball + share * total * total / 2 if ball < 5000 else np.inf
        table = {0: (0.0, [])}
        for i in range(parts):
            table = {s: min(((table[s - u][0] + cost[i, u], [*table[s - u][1], u]) for u in range(s + 1) if s - u in table),
                            key=lambda x: x[0]) for s in range(distance + 2)}
        work, budget = table[distance + 1]
        if work < best[0]:
            best = (work, [(bits, u - 1) for bits, u in zip(groups, budget) if u])
    return best[1]


def _probe(plan: list[tuple[list[int], int]]):
    """All keys that fingerprints look under, as ``(key, fingerprint, own)``; ``own`` marks a fingerprint's own key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("fingerprint")
            prints = column.to_numpy()
            for part, (bits, threshold) in enumerate(plan):
                value = np.full(len(prints), part << 40, np.int64)
                for at, bit in enumerate(bits):
                    value |= (prints >> bit & 1) << at
                for flips in (c for k in range(threshold + 1) for c in combinations(range(len(bits)), k)):
                    keys = value ^ sum(1 << b for b in flips)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), column, pa.array(np.full(len(keys), not flips))],
                                                     ["key", "fingerprint", "own"])

    return run


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index connected to each of ``size`` indexes by the pairs ``(a, b)``."""
    root = np.arange(size)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (root[a], root[b], a, b):
            np.minimum.at(new, side, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root


def _link(keys: np.ndarray, prints: np.ndarray, own: np.ndarray, distance: int) -> np.ndarray:
    """For rows sorted by key, the smallest row each is linked to within its key.

    Two rows are linked when their fingerprints differ in at most ``distance``
    bits and one of them lies under its own key.
    """
    n = len(keys)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if n else np.zeros(0, int)
    sizes = np.diff(np.r_[starts, n])
    last = np.repeat(starts + sizes, sizes)
    a_all, b_all = [], []
    small = np.repeat(sizes <= 64, sizes)
    for step in range(1, int(min(sizes.max(initial=0), 64))):
        a = np.flatnonzero(small & (np.arange(n) + step < last))
        b = a + step
        near = (np.bitwise_count(prints[a] ^ prints[b]) <= distance) & (own[a] | own[b])
        a_all.append(a[near])
        b_all.append(b[near])
    root = _roots(n, np.concatenate([np.zeros(0, int), *a_all]), np.concatenate([np.zeros(0, int), *b_all]))
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
        p, o, local = prints[start:start + size], own[start:start + size], np.arange(size)
        for lo in range(0, size, 256):
            near = (np.bitwise_count(p[lo:lo + 256, None] ^ p[None, :]) <= distance) & (o[lo:lo + 256, None] | o[None, :])
            a, b = np.nonzero(near)
            local = _roots(size, np.r_[np.arange(size), a + lo], np.r_[local, b])
        root[start:start + size] = start + local
    return root


_LINKS = "key long, block int, own boolean, a long, b long"


def _key_links(distance: int, block: int):
    """Links within each key of rows sorted by key, one at most for each row.

    A key with more than ``block`` rows is worked off in blocks of that size;
    their rows are also returned, with ``b`` null, so that blocks can be
    compared with each other by separate tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)]
        blocks, ended = 0, False
        source = iter(batches)
        while not ended:
            batch = next(source, None)
            ended = batch is None
            if not ended:
                new = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)]
                held = [np.concatenate([h, x.view(np.uint64) if i == 1 else x]) for i, (h, x) in enumerate(zip(held, new))]
            while len(held[0]):
                keys = held[0]
                first = int(np.searchsorted(keys, keys[0], "right"))
                if first > block or blocks:  # the first key is one of many rows
                    whole = first < len(keys) or ended
                    if first < block and not whole:
                        break
                    cut = min(first, block)
                    large, blocks = blocks, 0 if whole and cut == first else blocks + 1
                else:
                    cut = len(keys) if ended else int(np.searchsorted(keys, keys[-1]))
                    sizes = np.diff(np.flatnonzero(np.r_[True, keys[1:cut] != keys[:max(cut - 1, 0)], True])) if cut else []
                    over = np.flatnonzero(np.asarray(sizes) > block)
                    if len(over):
                        cut = int(np.sum(sizes[:over[0]]))
                    large = None
                    if not cut:
                        break
                k, p, o = (x[:cut] for x in held)
                held = [x[cut:] for x in held]
                root = _link(k, p, o, distance)
                to = np.flatnonzero(root != np.arange(cut))
                signed = p.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(k[to]), pa.nulls(len(to), pa.int32()), pa.nulls(len(to), pa.bool_()),
                     pa.array(signed[to]), pa.array(signed[root[to]])], ["key", "block", "own", "a", "b"])
                if large is not None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(k), pa.array(np.full(cut, large, np.int32)), pa.array(o), pa.array(signed),
                         pa.nulls(cut, pa.int64())], ["key", "block", "own", "a", "b"])

    return run


def _block_links(members: DataFrame, distance: int) -> DataFrame:
    """Links between different blocks of a key: each pair of blocks is one bounded group."""
    counts = members.groupBy("key").agg(F.max("block").alias("last"))
    other = F.explode(F.sequence(F.lit(0), F.col("last")))
    pairs = (members.join(counts, "key").where("last > 0").select("key", "block", "own", "a", other.alias("other"))
             .where("block != other")
             .select("key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "own", "a"))

    def run(table: pa.Table) -> pa.Table:
        prints = table.column("a").to_numpy().view(np.uint64)
        root = _link(np.zeros(len(prints), np.int64), prints, table.column("own").to_numpy(), distance)
        to = np.flatnonzero(root != np.arange(len(root)))
        signed = prints.view(np.int64)
        return pa.table({"a": signed[to], "b": signed[root[to]]})

    return pairs.groupBy("key", "i", "j").applyInArrow(run, "a long, b long")


def fingerprint_links(prints: DataFrame, distance: int = 4, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that connect all ``fingerprint`` values within ``distance`` bits of each other.

    ``prints`` has distinct fingerprints. Not every close pair is returned, but
    every close pair is connected by returned links, of which a key has fewer
    than rows.
    """
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(PLAN_SAMPLE).collect()
    plan = plan_parts(np.array([r["fingerprint"] for r in sample], np.int64).view(np.uint64), total, distance)
    rows = (prints.select("fingerprint").mapInArrow(_probe(plan), "key long, fingerprint long, own boolean")
            .repartition("key").sortWithinPartitions("key"))
    found = written(rows.mapInArrow(_key_links(distance, block), _LINKS), "simhash-links")
    within = found.where("b IS NOT NULL").select("a", "b")
    between = _block_links(found.where("b IS NULL"), distance)
    return within.unionByName(between).distinct()


def connected_roots(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; connected nodes share their root.

    Each round sends every node to one of its neighbours or itself, the first in
    an order that is drawn anew, and joins the links of what met. Long chains
    therefore shrink by a constant factor a round.
    """
    steps, turn = [], 0
    links = written(links.where("a != b").select("a", "b"), "links")
    while links.limit(1).count():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c, t=turn: F.struct(F.xxhash64(c, F.lit(t)).alias("o"), F.col(c).alias("to"))
        step = written(both.groupBy("a").agg(F.min(order("b")).alias("b"))
                       .select(F.col("a").alias("node"), F.least("b", order("a")).getField("to").alias("to")), "steps")
        steps.append(step)
        links = written(links.join(step.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                        .join(step.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
                        .where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                        .distinct(), "links")
        turn += 1
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = steps.pop()
    roots = roots.select("node", F.col("to").alias("root"))
    while steps:
        step = steps.pop()
        roots = (step.join(roots.select(F.col("node").alias("to"), "root"), "to", "left")
                 .select("node", F.coalesce("root", "to").alias("root")))
    return roots


def near_duplicate_groups(docs: DataFrame, words: int = 4, distance: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: each document's group of near copies.

    The group is named by its smallest ``doc_id``. Null texts count as empty and
    empty texts share a fingerprint, so they form a group. Every row is kept,
    repeated ids too; a null id never names a group unless all its ids are null.
    """
    prints = written(add_fingerprints(docs, words), "fingerprints")
    distinct = written(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_roots(fingerprint_links(distinct.select("fingerprint"), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(groups.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, fingerprints as hex."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
