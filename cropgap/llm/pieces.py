"""SentencePiece encoding and decoding of whole documents.

The ids are those that the library gives for the model file. The vocabulary has
no piece across a single space, so a text's ids are its words' ids in order:
each task encodes the words that it has not met before and looks up the rest.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropgap.llm.common import column_list, read_corpus_table, text_slices
from cropgap.llm.words import WordEncoder, process_encoder


def _word_encoder(processor: sentencepiece.SentencePieceProcessor) -> WordEncoder:
    return WordEncoder(lambda words: processor.encode(words, num_threads=1), keep_spaces=True)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each ``text``; a null or empty text has none.

    An input column named ``ids`` is replaced.
    """
    docs = docs.drop("ids")
    name = hashlib.sha256(model).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = process_encoder(name, lambda: _word_encoder(sentencepiece.SentencePieceProcessor(model_proto=model)))
        for batch in text_slices(batches):
            ids, many = encoder.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(many)], pa.int32()), pa.array(ids, pa.int32()))
            yield batch.append_column("ids", lists)

    return docs.mapInArrow(run, f"{column_list(docs)}, ids array<int>")


def _decoded(processor: sentencepiece.SentencePieceProcessor, ids: np.ndarray, ends: np.ndarray) -> Iterator[str]:
    """The text of each row's ids; ``ends`` is where the rows end in ``ids``."""
    start = 0
    for end in ends.tolist():
        yield processor.decode(ids[start:end].tolist()) if end > start else ""
        start = end


def decode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``decoded``, the text of each row's ``ids``; null ids give an empty text."""
    docs = docs.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            lists = batch.column("ids")
            ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
            for start, stop in _cuts(ends):
                ids = lists.slice(start, stop - start).flatten().to_numpy()
                texts = _decoded(processor, ids, ends[start:stop] - (ends[start - 1] if start else 0))
                yield batch.slice(start, stop - start).append_column("decoded", pa.array(texts, pa.string()))

    return docs.mapInArrow(run, f"{column_list(docs)}, decoded string")


def _cuts(ends: np.ndarray, most: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows with about ``most`` ids each, or one row."""
    start = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most, "right")))
        yield start, stop
        start = stop


def encode_checked(docs: DataFrame, model: bytes) -> DataFrame:
    """As :func:`encode_pieces`, with ``restored``, whether the ids decode to the very text.

    One pass does both, so a task needs one Python process and texts pass through it once.
    """
    docs = docs.drop("ids", "restored")
    name = hashlib.sha256(model).digest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        encoder = process_encoder(name, lambda: _word_encoder(processor))
        for batch in text_slices(batches, most=2 << 20):
            ids, many = encoder.encode(batch.column("text"))
            ends = np.cumsum(many)
            texts = (t.as_py() or "" for t in batch.column("text"))
            restored = [a == b for a, b in zip(_decoded(processor, ids, ends), texts)]
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids, pa.int32()))
            yield batch.append_column("ids", lists).append_column("restored", pa.array(restored, pa.bool_()))

    return docs.mapInArrow(run, f"{column_list(docs)}, ids array<int>, restored boolean")


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model file of a tokenizer folder, by default the one in ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, with whether they decode to the very text."""
    model = piece_model()
    coded = encode_checked(read_corpus_table(spark, folder, "documents").select("doc_id", "text"), model)
    return coded.select("doc_id", "ids", F.size("ids").alias("n_pieces"), "restored")
