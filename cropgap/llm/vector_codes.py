"""Compressed vectors: product codes with codebooks refined over all vectors.

Vectors of whole numbers are cut into equal parts. Each part position has a
codebook, and a vector's code names the nearest entry for each of its parts. A
round assigns every part and then moves each entry to the mean of its parts.

A part isn't measured against every entry again in each round. For every group
of ``GROUP`` entries it keeps a lower bound on its distance to them and the
round in which that bound was measured. All earlier codebooks are kept, so a
bound shrinks by the distance between where an entry was then and where it is
now, however far it wandered in between. Only groups whose shrunken bound
reaches the part's own entry are measured again.

Vectors never move between tasks: a round rewrites the table of codes and
bounds, and only sums for each entry are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropgap.llm.common import read_corpus_table, remove_written, written_to

PARTS = 4
ENTRIES = 256
ROUNDS = 4
GROUP = 8
# Larger whole numbers would give distances beyond a long; they count as this one.
MOST = 1 << 27
_STEPS = "vec_id long, label {label}, vector array<int>, code binary, bounds binary, rounds binary, error long"


def whole_vectors(vectors: DataFrame, vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``(vec_id, label, vector)`` with each component as ``floor(scale * x)``.

    Rows whose vector is null, empty or holds a null or non-finite component are
    left out. Components beyond ``MOST`` count as ``MOST``. Other columns are dropped.
    """
    inside = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda x: F.greatest(F.lit(-float(MOST)), F.least(
        F.lit(float(MOST)), F.floor(x.cast("double") * scale).cast("double"))).cast("int"))
    return vectors.where(F.size(F.coalesce(vector, F.array())) > 0).where(inside).select(
        F.col("vec_id").cast("long"), "label", whole.alias("vector"))


def _squares(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of every row of ``x`` to every entry; exact for whole numbers."""
    return (x * x).sum(1)[:, None] - 2 * (x @ entries.T) + (entries * entries).sum(1)


def assign(x: np.ndarray, history: np.ndarray, code: np.ndarray, bounds: np.ndarray,
           rounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest entry of the newest codebook for each row of ``x``, ties to the lower index.

    ``history`` holds the codebooks of all rounds so far. ``code`` is each row's
    last entry; ``bounds`` and ``rounds`` hold, for each group of entries, the
    least distance to any but the row's own entry and the round of that
    measurement; both are updated in place. Returns the codes, the squared
    distances and how many groups were measured.
    """
    now, last = history[-1], len(history) - 1
    moved = np.sqrt(((now - history).astype(np.float64) ** 2).sum(2))
    moved = np.maximum.reduceat(moved, np.arange(0, len(now), GROUP), axis=1)
    found, error = code.copy(), ((x - now[code]) ** 2).sum(1)
    own = np.sqrt(error.astype(np.float64))
    left = bounds.astype(np.float64) - moved[rounds, np.arange(bounds.shape[1])]
    due = left <= (own * (1 + 1e-9) + 1e-6)[:, None]
    nearest = np.full(bounds.shape, -1)
    second = np.zeros(bounds.shape)
    for g in range(bounds.shape[1]):
        rows = np.flatnonzero(due[:, g])
        if not len(rows):
            continue
        first = g * GROUP
        squares = _squares(x[rows], now[first:first + GROUP])
        at = squares.argmin(1)
        least = squares[np.arange(len(rows)), at]
        better = (least < error[rows]) | ((least == error[rows]) & (at + first < found[rows]))
        found[rows[better]], error[rows[better]] = at[better] + first, least[better]
        nearest[rows, g] = at + first
        bounds[rows, g] = _lowered(least)
        squares = squares.astype(np.float64)
        squares[np.arange(len(rows)), at] = np.inf
        second[rows, g] = squares.min(1)
    rounds[due] = last
    # A row's own entry doesn't count for its group's bound; one that it has just left does again.
    is_own = nearest == found[:, None]
    bounds[is_own] = _lowered(second[is_own])
    gone = np.flatnonzero(found != code)
    gone = gone[~due[gone, code[gone] // GROUP]]
    bounds[gone, code[gone] // GROUP] = 0
    return found, error, int(due.sum())


def _lowered(squares: np.ndarray) -> np.ndarray:
    """Distances as half-precision numbers that are never above the true ones."""
    near = np.minimum(np.sqrt(squares.astype(np.float64)), 60000).astype(np.float16)
    return np.nextafter(near, np.float16(-1))


def _matrix(column: pa.Array, kind: type, rows: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, PARTS, -1).copy()


def _bytes(values: np.ndarray) -> pa.Array:
    return pa.array([v.tobytes() for v in values], pa.binary())


def _assign_all(steps: DataFrame, history: np.ndarray) -> DataFrame:
    """The table of codes and bounds, brought up to the newest codebooks."""
    groups = -(-history.shape[2] // GROUP)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x = batch.column("vector").flatten().to_numpy().reshape(n, PARTS, -1)
            # Doubles hold these squares exactly and are much faster to multiply.
            small = max(np.abs(x).max(), np.abs(history).max()) < 1 << 22
            x, books = (a.astype(np.float64 if small else np.int64) for a in (x, history))
            if batch.column("code").null_count:
                code = np.zeros((n, PARTS), np.uint8)
                bounds, rounds = np.zeros((n, PARTS, groups), np.float16), np.zeros((n, PARTS, groups), np.uint8)
            else:
                code = _matrix(batch.column("code"), np.uint8, n)[:, :, 0]
                bounds, rounds = _matrix(batch.column("bounds"), np.float16, n), _matrix(batch.column("rounds"), np.uint8, n)
            error = np.zeros(n, np.int64)
            for p in range(PARTS):
                found, squares, _ = assign(x[:, p], books[:, p], code[:, p].astype(np.int64), bounds[:, p], rounds[:, p])
                code[:, p] = found
                error += squares.astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "vector")), _bytes(code), _bytes(bounds), _bytes(rounds), pa.array(error)],
                ["vec_id", "label", "vector", "code", "bounds", "rounds", "error"])

    return steps.mapInArrow(run, _STEPS.format(label=steps.schema["label"].dataType.simpleString()))


def _moved_entries(steps: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each entry at the floored mean of its parts; unused entries stay."""
    _, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each entry its components' sums and, behind them, the number of parts.
        sums = np.zeros((PARTS * entries, width + 1), np.int64)
        for batch in batches:
            n = batch.num_rows
            if n:
                x = batch.column("vector").flatten().to_numpy().reshape(n, PARTS, width)
                at = _matrix(batch.column("code"), np.uint8, n)[:, :, 0] + np.arange(PARTS) * entries
                for i in range(width):
                    sums[:, i] += np.bincount(at.ravel(), x[:, :, i].ravel(), len(sums)).astype(np.int64)
                sums[:, width] += np.bincount(at.ravel(), minlength=len(sums))
        used = np.flatnonzero(np.repeat(sums[:, width] > 0, width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.ravel()[used])], ["place", "total"])

    totals = (steps.select("vector", "code").mapInArrow(run, "place long, total long")
              .groupBy("place").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")))
    # At most one row for each number in the codebooks.
    sums = {r.place: int(r.total) for r in totals.collect()}
    moved = books.copy()
    for e in range(PARTS * entries):
        many = sums.get(e * (width + 1) + width)
        if many:
            moved[e // entries, e % entries] = [sums[e * (width + 1) + i] // many for i in range(width)]
    return moved


def encode_vectors(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``(vec_id, label, vector)`` and the codebooks, as ``[part, entry, component]``.

    ``vector`` holds whole numbers, as :func:`whole_vectors` gives them, all of
    one length that ``PARTS`` divides; others raise an error. The codebooks start
    from the vectors with the smallest ids: equal ids go by vector, and null ids
    come last. With fewer than ``entries`` vectors there are as many entries as
    vectors. The result has ``vec_id``, ``label``, ``vector``, ``code`` (a byte for each
    part) and ``error``, the squared distance to the coded vector; repeated rows
    are all coded. An empty table gives no codes and empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part: use 1 to 256 entries")
    spark = vectors.sparkSession
    first = [r.vector for r in vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()]
    width = len(first[0]) if first else PARTS
    if width % PARTS or not vectors.where(F.size("vector") != width).isEmpty():
        raise ValueError(f"vectors must all have one length, divisible by {PARTS}")
    books = np.array(first, np.int64).reshape(len(first), PARTS, width // PARTS).transpose(1, 0, 2)
    missing = {c: F.lit(None).cast("binary") for c in ("code", "bounds", "rounds")}
    steps, path = vectors.withColumns(missing | {"error": F.lit(None).cast("long")}), None
    history = books[None]
    for r in range(rounds + 1 if first else 0):
        if r:
            history = np.concatenate([history, _moved_entries(steps, history[-1])[None]])
        steps, new = written_to(_assign_all(steps, history), "vector-codes")
        # The last round's table has been read to its end.
        if path:
            remove_written(spark, path)
        path = new
    return steps.drop("bounds", "rounds"), history[-1]


def codebook_digest(books: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings, with their errors, the error of each label and the codebooks' digest."""
    codes, books = encode_vectors(whole_vectors(read_corpus_table(spark, folder, "embeddings")))
    labels = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(codebook_digest(books)).alias("codebooks_sha256")))
