"""Tokenized corpora as files of range-coded shards.

Documents are sorted by id, tokenized and closed with an end id; each task codes
its ids in shards of whole documents. A shard is one row: its place, the ids and
lengths of its documents, and the coded ids (see :mod:`cropgap.llm.token_coder`).
The rows are written as Parquet, so any store that Spark writes to will do.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cropgap.llm.common import read_corpus_table, text_slices
from cropgap.llm.token_coder import decode_ids, encode_ids
from cropgap.llm.words import WordEncoder, process_encoder
from cropgap.session import fresh_path

# Ids after which a shard is closed; a longer document has a shard of its own.
SHARD_IDS = 2_000_000
_SHARDS = "part int, shard int, n_ids long, doc_ids array<bigint>, lengths array<int>, payload binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Write the ids of each ``text`` in ascending ``doc_id`` order to a new folder ``path``.

    ``tokenizer`` is the JSON of a tokenizer. A null text is empty and has just
    the end id; null document ids come first.
    """

    name = hashlib.sha256(tokenizer.encode()).digest()

    def make() -> WordEncoder:
        whole = Tokenizer.from_str(tokenizer)
        merges = whole.model

        def encode(words: list[str]) -> list[list[int]]:
            # Nothing is left to normalise or split in a word of small letters, so it can go straight to the merges.
            plain = [w.isascii() and w.isalpha() and w.islower() for w in words]
            rest = iter(whole.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
            return [[t.id for t in merges.tokenize(w)] if p else next(rest).ids for w, p in zip(words, plain)]

        return WordEncoder(encode)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = process_encoder(name, make)
        held: list[tuple[list, np.ndarray, np.ndarray]] = []
        part = shard = size = 0

        def close() -> pa.RecordBatch:
            ids, lengths = (np.concatenate([h[i] for h in held]) for i in (1, 2))
            names = [i for h in held for i in h[0]]
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([shard], pa.int32()), pa.array([len(ids)], pa.int64()),
                 pa.array([names], pa.list_(pa.int64())), pa.array([lengths.tolist()], pa.list_(pa.int32())),
                 pa.array([encode_ids(ids)], pa.binary())], ["part", "shard", "n_ids", "doc_ids", "lengths", "payload"])

        for batch in text_slices(batches, most=2 << 20):
            ids, many = encoder.encode(batch.column("text"))
            part = batch.column("part")[0].as_py()
            held.append((batch.column("doc_id").to_pylist(), np.insert(ids, np.cumsum(many), end_id), many + 1))
            size += len(ids)
            if size >= SHARD_IDS:
                yield close()
                held, size, shard = [], 0, shard + 1
        if held:
            yield close()

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id()).mapInArrow(run, _SHARDS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document; ``start`` counts the ids before it in all files."""
    shards = spark.read.schema(_SHARDS).parquet(path)
    # Sums for each task's shards first, so that the one sequence over all has a row a task.
    parts = shards.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    own = F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    places = (shards.select("part", "shard", "n_ids").withColumn("own", F.coalesce(own, F.lit(0))).join(parts, "part")
              .select("part", "shard", (F.col("own") + F.col("before")).alias("start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for names, lengths, payload, start in zip(*(batch.column(c) for c in ("doc_ids", "lengths", "payload", "start"))):
                ids, ends = decode_ids(payload.as_py()), np.r_[0, np.cumsum(lengths.values.to_numpy())]
                for lo in range(0, len(ends) - 1, 500):
                    cut = ends[lo:lo + 501]
                    lists = pa.ListArray.from_arrays(pa.array(cut - cut[0], pa.int32()), pa.array(ids[cut[0]:cut[-1]], pa.int32()))
                    yield pa.RecordBatch.from_arrays([names.values.slice(lo, 500), pa.array(cut[:-1] + start.as_py(), pa.int64()), lists],
                                                     ["doc_id", "start", "ids"])

    return shards.join(places, ["part", "shard"]).select("doc_ids", "lengths", "payload", "start").mapInArrow(
        run, "doc_id long, start long, ids array<int>")


def token_digests(ids: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` from the documents' ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            sums = [zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in lists]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array([len(x) for x in lists], pa.int64()),
                                              pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return ids.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, read these back and digest each document's ids."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    path = fresh_path(spark, "token-files")
    write_token_files(read_corpus_table(spark, folder, "documents"), path, tokenizer)
    return token_digests(read_token_files(spark, path))
