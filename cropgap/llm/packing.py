"""Packs tokenized documents into training sequences of one length.

A document longer than a sequence is first cut into full ones. What is left, the
longest piece first, goes into the open sequence with the least room that still
takes it (best fit), or opens a new one. A tree over the possible amounts of
room finds that sequence in a few steps.

Pieces are dealt out evenly to tasks that each pack up to ``TASK_PIECES`` of them, so
memory is bounded and only a few sequences a task stay part empty. The ids
themselves stay in the written table of pieces; only lengths are packed.
"""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cropgap.llm.common import read_corpus_table, text_slices, written

LENGTH = 2048
TASK_PIECES = 400_000
# How the vocabulary's texts are split into words before byte pairs are merged.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_pair_encoder(folder: str) -> tiktoken.Encoding:
    """The byte-level vocabulary of a tokenizer folder; its special tokens count as such in texts."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    added = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).get_added_tokens_decoder()
    return tiktoken.Encoding("byte_bpe_50k", pat_str=_WORDS, mergeable_ranks=ranks,
                             special_tokens={token.content: i for i, token in added.items()})


def cut_documents(docs: DataFrame, tokenizers: str, length: int = LENGTH, end_id: int = 1) -> DataFrame:
    """Pieces of at most ``length`` tokens of every document, all but its last full.

    Each document's ids are followed by ``end_id``; a null text is empty. A piece
    has its document's id, its ``start`` there in ids, its own ``length``, its
    ``ids`` as little-endian 32-bit numbers with their checksum, and the document's
    number of tokens. Rows with null or repeated ids are cut like any other.
    Further columns are dropped.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(tokenizers)
        for batch in text_slices(batches):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = np.append(encoder.encode_to_numpy(text or "", allowed_special="all"), end_id).astype("<u4")
                for start in range(0, len(ids), length):
                    piece = ids[start:start + length]
                    rows.append((doc_id, start, len(piece), len(ids), piece.tobytes(), zlib.crc32(piece)))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                             ["doc_id", "start", "length", "doc_tokens", "ids", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start long, length int, doc_tokens long, ids binary, ids_crc32 long")


class _OpenSequences:
    """Sequences with room left, found by the least room that is enough.

    A segment tree over the amounts of room counts the sequences below each node.
    """

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, room: int, many: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += many
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        self._with_room[room].append(sequence)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the tightest sequence for ``size`` and its room, if there is one."""
        count, node = self._count, size + self._leaves
        if not count[node]:
            # Up to the first subtree on the right that holds a sequence, then down its left edge.
            while node & 1 or not count[node + 1]:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self._leaves:
                node = 2 * node + (not count[2 * node])
        room = node - self._leaves
        self._add(room, -1)
        return self._with_room[room].pop(), room


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset for each of ``sizes``, which are taken in the given order."""
    opened, sequences, offsets, new = _OpenSequences(length), [], [], 0
    for size in sizes.tolist():
        found = None if size == length else opened.take(size)
        if found is None:
            found, new = (new, length), new + 1
        sequence, room = found
        sequences.append(sequence)
        offsets.append(length - room)
        if room > size:
            opened.put(sequence, room - size)
    return np.array(sequences, np.int64), np.array(offsets, np.int64)


def place_pieces(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(piece_id, sequence_id, offset)`` for pieces with a unique ``piece_id`` and a ``length`` from 1.

    A longer piece than a sequence raises an error. Sequence ids are unique but have gaps.
    """
    pieces = pieces.select("piece_id", "length")
    tasks = -(-pieces.count() // TASK_PIECES) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, pa.schema([("piece_id", pa.int64()), ("length", pa.int32())]))
        ids, sizes = (held.column(c).to_numpy() for c in ("piece_id", "length"))
        if len(sizes) and sizes.max() > length:
            raise ValueError(f"a piece is longer than a sequence of {length}")
        # Equal sizes go by id, so that a repeated task packs alike.
        order = np.lexsort((ids, -sizes))
        sequences, offsets = best_fit(sizes[order], length)
        sequences += TaskContext.get().partitionId() << 32
        for batch in pa.table([ids[order], sequences, offsets], ["piece_id", "sequence_id", "offset"]).to_batches(100_000):
            yield batch

    return pieces.repartition(tasks).mapInArrow(run, "piece_id long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizers: str, length: int = LENGTH) -> DataFrame:
    """The pieces of :func:`cut_documents` with their ``sequence_id`` and ``offset`` there.

    Pieces in a sequence follow each other without gaps. ``tokenizers`` is the
    folder of tokenizer files, which every executor must have.
    """
    pieces = written(cut_documents(docs, tokenizers, length).withColumn("piece_id", F.monotonically_increasing_id()), "token-pieces")
    return pieces.join(place_pieces(pieces, length), "piece_id").drop("piece_id")


def training_sequences(packed: DataFrame, length: int = LENGTH, pad_id: int = 0) -> DataFrame:
    """``(sequence_id, n_tokens, ids)``: the joined ids of each sequence, padded to ``length``.

    ``n_tokens`` counts the ids without padding.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(bytearray()), lambda ids, piece: F.concat(ids, piece.ids))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids")).withColumn(
        "ids", F.rpad("ids", F.lit(4 * length), F.lit(bytearray(pad_id.to_bytes(4, "little")))))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    packed = pack_documents(read_corpus_table(spark, folder, "documents"), tokenizers or os.environ["TOKENIZER_DIR"])
    return packed.select("doc_id", "start", F.col("length").cast("long"), "ids_crc32", "doc_tokens", "sequence_id", "offset")
