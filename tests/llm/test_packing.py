"""Packing against the tokenizer library, an exact round trip and a plain best fit."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cropgap.llm.packing import best_fit, pack_documents, packed_documents, place_pieces, training_sequences


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer(folder):
    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def check_packed(rows, docs, tokenizer, length):
    """Every id of every document lies in one piece, and pieces fill their sequences from the start."""
    of = {}
    for r in sorted(rows, key=lambda r: r.start):
        of.setdefault((r.doc_id, r.doc_tokens), []).append(r)
    found = []
    for doc_id, text in docs:
        ids, start = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        pieces = of[doc_id, len(ids)]
        while start < len(ids):
            r = next(r for r in pieces if r.start == start and r.ids_crc32 == zlib.crc32(np.array(ids[start:start + r.length], "<u4")))
            pieces.remove(r)
            found.append(r)
            start += r.length
    assert len(found) == len(rows)
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= length
    return ends


def test_packed_ids_come_back(spark, folder, tokenizer):
    odd = [None, "", " ", "a  b \n\t c   ", "<|endoftext|> it's THE end<|endoftext|>", "naïve 東京 😀  x", "x" * 5000, " " * 5000,
           "many words in one text " * 3000, "12345 67,8!?", "same text", "same text"]
    docs = [*enumerate(odd, 1), (11, "same text"), (None, "no id")]
    table = spark.createDataFrame([(*d, 7, "s") for d in docs], "doc_id long, text string, length int, ids string").repartition(3)
    packed = pack_documents(table, folder, 256)
    rows = packed.collect()
    ends = check_packed(rows, docs, tokenizer, 256)
    sequences = {r.sequence_id: r for r in training_sequences(packed, 256, 9).collect()}
    assert {k: r.n_tokens for k, r in sequences.items()} == ends
    for r in rows:
        ids = np.frombuffer(sequences[r.sequence_id].ids, "<u4")
        assert len(ids) == 256 and bytes(ids[r.offset:r.offset + r.length]) == bytes(r.ids) and (ids[ends[r.sequence_id]:] == 9).all()


def test_best_fit_takes_the_tightest_sequence():
    sizes = -np.sort(-np.random.default_rng(1).integers(1, 101, 3000))
    rooms, expected = [], []
    for size in sizes:
        fits = [(room, -i) for i, room in enumerate(rooms) if room >= size]
        room, i = min(fits) if fits else (100, -len(rooms))
        if not fits:
            rooms.append(100)
        rooms[-i] -= size
        expected.append(100 - room)
    sequences, offsets = best_fit(sizes, 100)
    assert offsets.tolist() == expected and len(set(sequences.tolist())) == len(rooms)


def test_empty_table_and_long_pieces(spark, folder):
    none = spark.createDataFrame([], "doc_id long, text string")
    packed = pack_documents(none, folder)
    assert packed.count() == training_sequences(packed).count() == 0
    with pytest.raises(Exception, match="longer than a sequence"):
        place_pieces(spark.createDataFrame([(1, 11)], "piece_id long, length int"), 10).collect()


def test_little_padding(spark, small_dir, tokenizer):
    rows = packed_documents(spark, small_dir).collect()
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    ends = check_packed(rows, docs, tokenizer, 2048)
    assert 2048 * len(ends) < 1.02 * sum(ends.values())
