"""Document fingerprints by winnowing.

Every run of ``K`` characters is hashed with a rolling hash, and from every
``WINDOW`` consecutive hashes the smallest is kept, the rightmost one if
several are equal. Two texts that share a passage of ``K + WINDOW - 1``
characters therefore share a kept hash; the positions say where.

Comparing each document with its successor needs both texts in one place. The
documents are sorted into ranges of ids, each task goes through its range in
order, and only the first and last document of each range are handed on to be
compared across ranges, so every text is shuffled once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropgap.llm.common import read_corpus_table, written

K = 24
WINDOW = 64
_BASE = 0x9E3779B97F4A7C15


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def winnow(text: str, k: int = K, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Kept 32-bit hashes and their positions, in text order.

    A text shorter than ``k`` characters has one hash, of the whole text; an
    empty one has none.
    """
    points = _code_points(text).astype(np.uint64)
    if not len(points):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    # Hashes of runs of 2^j characters are combined into runs of k, so a run costs log k steps, not k.
    k = min(k, len(points))
    power, run, width = _BASE, points + np.uint64(1), 1
    total, done = None, 0
    while True:
        if k & width:
            tail = run[done:done + len(points) - k + 1]
            total = tail.copy() if total is None else total * np.uint64(power) + tail
            done += width
        if 2 * width > k:
            break
        run = run[:-width] * np.uint64(power) + run[width:]
        power, width = power * power % (1 << 64), 2 * width
    total ^= total >> np.uint64(29)
    hashes = (total * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(32)
    # The low half counts down from the end, so the smallest value is the rightmost of equal hashes.
    n = len(hashes)
    best = (hashes << np.uint64(32)) | np.arange(n, 0, -1).astype(np.uint64)
    size, width = min(window, n), 1
    while 2 * width <= size:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    if size > width:
        best = np.minimum(best[:len(best) - (size - width)], best[size - width:])
    best = best[np.r_[True, best[1:] != best[:-1]]]
    return (best >> np.uint64(32)).astype(np.uint32), n - (best & np.uint64(0xFFFFFFFF)).astype(np.int64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of kept hashes that two texts have in common; two texts without hashes are alike."""
    a, b = np.unique(a), np.unique(b)
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following`` as there is."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _as_bytes(hashes: np.ndarray) -> bytes:
    return hashes.astype(">u4").tobytes()


# Digests stay binary until the end, which halves what is written between the steps.
_RESULT = ("doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
           "near_edited double, near_next double")


def _compare(doc_id: int | None, text: str, kept: np.ndarray, following: str, next_kept: np.ndarray) -> tuple:
    edited = edited_text(text, following)
    edited_kept = winnow(edited)[0]
    return (doc_id, len(text), hashlib.sha256(edited.encode()).digest(), _as_bytes(kept), _as_bytes(edited_kept),
            likeness(kept, edited_kept), likeness(kept, next_kept))


def _table(rows: list[tuple], edge: tuple = (None, None, None)) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 3, pa.float64(), pa.float64(), pa.int32(), pa.string(), pa.string()]
    names = [c.split()[0] for c in _RESULT.split(", ")] + ["part", "first_text", "last_text"]
    columns = list(zip(*[(*r, *edge) for r in rows])) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _compare_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the successive documents of one sorted range; hand on its first and last text."""
    held = None
    part = None
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            cut, rows = batch.slice(start, 500), []
            for doc_id, text, part in zip(*(cut.column(i).to_pylist() for i in range(3))):
                kept = winnow(text)[0]
                if held is None:
                    yield _table([(None,) * 7], (part, text, None))
                else:
                    rows.append(_compare(*held, text, kept))
                held = (doc_id, text, kept)
            yield _table(rows)
    if held is not None:
        yield _table([(held[0], *(None,) * 6)], (part, None, held[1]))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited text, and their likeness.

    The edited text takes its last half from the next document in ``doc_id``
    order, the last document's from the first. A null text is empty, a null id
    sorts first, and rows with equal ids are ordered by text. A lone document is
    its own successor.
    """
    ranged = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
              .repartitionByRange("doc_id", F.xxhash64("text"))
              .sortWithinPartitions("doc_id", F.xxhash64("text"), "text"))
    done = written(ranged.withColumn("part", F.spark_partition_id()).mapInArrow(
        _compare_range, f"{_RESULT}, part int, first_text string, last_text string"), "winnowed")
    # Two rows for each range, however many documents it has.
    edges = done.where("part IS NOT NULL").groupBy("part").agg(
        F.max("doc_id").alias("doc_id"), F.max("first_text").alias("first_text"), F.max("last_text").alias("last_text"))
    order = Window.orderBy("part")
    first = edges.orderBy("part").limit(1).select(F.col("first_text").alias("wrapped"))
    meets = (edges.withColumn("following", F.lead("first_text").over(order)).join(F.broadcast(first))
             .select("doc_id", F.col("last_text").alias("text"), F.coalesce("following", "wrapped").alias("following")))

    def compare_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_compare(i, t, winnow(t)[0], f, winnow(f)[0]) for i, t, f in zip(*(c.to_pylist() for c in batch.columns))]
            yield _table(rows).select(range(7))

    names = [c.split()[0] for c in _RESULT.split(", ")]
    whole = done.where("part IS NULL").select(names).unionByName(meets.mapInArrow(compare_edges, _RESULT))
    return whole.withColumns({c: F.lower(F.hex(c)) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")})


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Winnowed fingerprints of all documents, compared with their edited texts and successors."""
    return compare_with_next(read_corpus_table(spark, folder, "documents"))
