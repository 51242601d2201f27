"""Exact top-k search by inner product with M-trees.

Inner products are turned into distances: every vector gets one more component
that brings it to the same length, after which the nearest vectors are those
with the largest inner products. The vectors are dealt into trees of bounded
size. A tree is a set of pages; a page has a routing vector, the radius that
covers its entries, and each entry's distance to the routing vector. A search
takes pages in order of the least distance they can hold, stops when that
exceeds the k-th best so far, and skips entries that the triangle inequality
rules out from the stored distances. Scores are computed from integers.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropgap.llm.common import read_corpus_table, written

TREE_ROWS = 8192
PAGE_ROWS = 128
QUERY_BLOCK = 4096


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``(vec_id, v)`` with ``v = floor(scale * x)`` for each component.

    Rows whose vector is null or has a null or non-finite component are left out.
    """
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(usable).select(F.col("vec_id").cast("long"), F.transform(
        "embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("v"))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of floats; missing components at the end are 0."""
    rows = column.to_pylist()
    out = np.zeros((len(rows), width))
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out


def _scores(a: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Integer inner products, through floats only where these are exact; held within the range of a long."""
    if np.abs(a).max(initial=0) * np.abs(q).max(initial=0) * len(q) < 2.0 ** 53:
        return (a @ q).astype(np.int64)
    ends = np.iinfo(np.int64)
    return np.array([min(max(sum(int(x) * int(y) for x, y in zip(r, q)), ends.min), ends.max) for r in a], dtype=np.int64)


def _build(width: int, longest: float):
    """Pages of one tree; ``longest`` is the greatest squared length of any vector."""

    def run(table: pa.Table) -> pa.Table:
        v = _matrix(table.column("v"), width)
        ids = table.column("vec_id").to_numpy()
        whole = np.c_[v, np.sqrt(np.maximum(longest - (v ** 2).sum(1), 0))]
        order = np.argsort(ids, kind="stable")
        routers = whole[order[::PAGE_ROWS]]
        squares = (routers ** 2).sum(1)
        nearest = np.concatenate([(squares - 2 * whole[i:i + 1024] @ routers.T).argmin(1) for i in range(0, len(ids), 1024)])
        pages = []
        for p in range(len(routers)):
            own = np.flatnonzero(nearest == p)
            apart = np.sqrt(((whole[own] - routers[p]) ** 2).sum(1))
            # A router that draws many entries fills several pages, near ones first, each with a tight radius.
            own, apart = own[np.argsort(apart)], np.sort(apart)
            for lo in range(0, len(own), PAGE_ROWS):
                cut = slice(lo, lo + PAGE_ROWS)
                pages.append((routers[p].tobytes(), float(apart[cut][-1]), ids[own[cut]].tobytes(), v[own[cut]].tobytes(),
                              apart[cut].tobytes()))
        columns = list(zip(*pages))
        kinds = (pa.binary(), pa.float64(), pa.binary(), pa.binary(), pa.binary())
        return pa.table({"tree": pa.array([table.column("tree")[0].as_py()] * len(pages), pa.int64()),
                         **{n: pa.array(c, k) for n, c, k in zip(("router", "radius", "ids", "vectors", "apart"), columns, kinds)}})

    return run


def _search(width: int, longest: float, k: int):
    def run(pages: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if pages.num_rows and queries.num_rows:
            routers = np.stack([np.frombuffer(r, float) for r in pages.column("router").to_pylist()])
            radius = pages.column("radius").to_numpy()
            ids, vectors, apart = ([np.frombuffer(x, kind) for x in pages.column(n).to_pylist()]
                                   for n, kind in (("ids", np.int64), ("vectors", float), ("apart", float)))
            vectors = [x.reshape(-1, width) for x in vectors]
            for query_id, q in zip(queries.column("vec_id").to_pylist(), _matrix(queries.column("v"), width)):
                length = q @ q
                to_router = np.sqrt(((routers - np.r_[q, 0]) ** 2).sum(1))
                least = to_router - radius
                slack = 1e-6 * (1 + np.sqrt(length + longest))
                best_s, best_i, reach = np.zeros(0, np.int64), np.zeros(0, np.int64), np.inf
                for p in np.argsort(least):
                    if least[p] > reach + slack:
                        break
                    open_ = (np.abs(to_router[p] - apart[p]) <= reach + slack) & (ids[p] != query_id)
                    if not open_.any():
                        continue
                    s = np.r_[best_s, _scores(vectors[p][open_], q)]
                    i = np.r_[best_i, ids[p][open_]]
                    top = np.lexsort((i, -s))[:k]
                    best_s, best_i = s[top], i[top]
                    if len(top) == k:
                        reach = np.sqrt(max(length + longest - 2 * float(best_s[-1]), 0))
                found += [(query_id, int(i), int(s)) for i, s in zip(best_i, best_s)]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})

    return run


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best vectors for each query, all if there are fewer.

    Both tables have ``vec_id`` and an integer vector ``v``; shorter vectors are
    filled with zeros. A query is never its own answer, and equal scores are
    ranked by ``vec_id``. Rows without a ``vec_id`` take no part. Queries are searched in
    blocks, each against every tree.
    """
    vectors, queries = written(vectors.where("vec_id IS NOT NULL"), "vectors"), queries.where("vec_id IS NOT NULL")
    size = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    facts = vectors.agg(F.count("*").alias("n"), F.max(F.size("v")).alias("width"), F.max(size).alias("longest")).first()
    trees, width, longest = max(1, ceil(facts["n"] / TREE_ROWS)), facts["width"] or 0, facts["longest"] or 0.0
    blocks = max(1, ceil(queries.count() / QUERY_BLOCK))
    pages = written(vectors.withColumn("tree", F.pmod(F.xxhash64("vec_id"), F.lit(trees))).groupBy("tree").applyInArrow(
        _build(width, longest), "tree long, router binary, radius double, ids binary, vectors binary, apart binary"), "pages")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("tree", every(trees))
    found = (pages.withColumn("block", every(blocks)).groupBy("tree", "block")
             .cogroup(asked.groupBy("tree", "block")).applyInArrow(_search(width, longest, k), "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others."""
    vectors = integer_vectors(read_corpus_table(spark, folder, "embeddings"))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"))
