"""Product codes against a plain version that measures every entry in every round."""

import numpy as np
import pytest

from cropgap.llm import vector_codes
from cropgap.llm.vector_codes import PARTS, codebook_digest, embedding_codes, encode_vectors, whole_vectors


def plain_codes(rows, entries, rounds):
    """``{vec_id: (code, error)}`` and the codebooks, in Python's own whole numbers."""
    width = len(rows[0][1]) // PARTS
    cut = [(i, [v[p * width:(p + 1) * width] for p in range(PARTS)]) for i, v in rows]
    books = [[parts[p] for _, parts in sorted(cut)[:entries]] for p in range(PARTS)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(PARTS):
            of = [[] for _ in books[p]]
            for _, parts in cut:
                of[nearest(p, parts[p])[1]].append(parts[p])
            books[p] = [[sum(c) // len(own) for c in zip(*own)] if own else e for own, e in zip(of, books[p])]
    found = [(i, [nearest(p, parts[p]) for p in range(PARTS)]) for i, parts in cut]
    return sorted((i, bytes(n[1] for n in near), sum(n[0] for n in near)) for i, near in found), books


@pytest.mark.parametrize("scale, spread", [(1, 5), (400, 900), (1, 60_000_000)])
def test_codes_equal_the_plain_ones(spark, scale, spread):
    """Small numbers give many ties; the largest don't fit in doubles."""
    draw = np.random.default_rng(3)
    centres = draw.integers(-spread, spread + 1, (12, 16))
    rows = [(i, (centres[i % 12] + draw.integers(-2, 3, 16) * scale).tolist()) for i in range(500)] + [(7, [1] * 16)] * 3
    table = spark.createDataFrame([(i, i % 3, v) for i, v in rows], "vec_id long, label int, vector array<int>").repartition(5)
    codes, books = encode_vectors(table, entries=40, rounds=4)
    plain, plain_books = plain_codes(rows, 40, 4)
    assert books.tolist() == plain_books
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in codes.collect()) == plain


def test_bounds_spare_most_groups():
    draw = np.random.default_rng(5)
    centres = draw.normal(0, 400, (64, 16))
    x = np.floor(np.repeat(centres, 50, 0) + draw.normal(0, 20, (3200, 16)))
    history, code = x[::50][None], np.zeros(len(x), np.int64)
    bounds, rounds, measured = np.zeros((len(x), 8), np.float16), np.zeros((len(x), 8), np.uint8), []
    for _ in range(4):
        code, error, due = vector_codes.assign(x, history, code, bounds, rounds)
        assert (error == ((x[:, None] - history[-1]) ** 2).sum(2).min(1)).all()
        measured.append(due / bounds.size)
        means = np.array([np.floor(x[code == e].mean(0)) if (code == e).any() else history[-1][e] for e in range(64)])
        history = np.concatenate([history, means[None]])
    assert measured[0] == 1 and measured[-1] < 0.2


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, None, [0.5, -0.0001, 0.25, 1.0]), (1, None, [0.5, -0.0001, 0.25, 1.0]), (None, 2, [1e30, 0.0, 0.0, 0.0]),
            (3, 2, None), (4, 2, []), (5, 2, [nan, 0.0, 0.0, 0.0]), (6, 2, [0.0, -inf, 0.0, 0.0]), (7, 2, [0.0, None, 0.0, 0.0])]
    table = spark.createDataFrame([(*r, b"x", 5) for r in rows], "vec_id long, label int, embedding array<float>, code binary, error int")
    whole = whole_vectors(table)
    assert sorted(map(str, (r.vector for r in whole.collect()))) == sorted(map(str, [[512, -1, 256, 1024]] * 2 + [[1 << 27, 0, 0, 0]]))
    codes, books = encode_vectors(whole)
    assert books.shape == (4, 3, 1)
    assert sorted((r.vec_id or 0, bytes(r.code).hex(), r.error) for r in codes.collect()) == [(0, "02020202", 0)] + [(1, "00000000", 0)] * 2
    codes, books = encode_vectors(whole.where("false"))
    assert codes.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        encode_vectors(spark.createDataFrame([(1, 1, [1, 2, 3, 4]), (2, 1, [1] * 8)], "vec_id long, label int, vector array<int>"))


def test_embedding_codes(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    rows = [(r.vec_id, r.vector, r.label) for r in whole_vectors(table).collect()]
    plain, books = plain_codes([r[:2] for r in rows], 256, 4)
    found = embedding_codes(spark, odd_dir).collect()
    assert sorted((r.vec_id, bytes.fromhex(r.code), r.error) for r in found) == plain
    assert {r.codebooks_sha256 for r in found} == {codebook_digest(np.array(books))}
    label = {}
    for r in found:
        label.setdefault(r.label_error, 0)
        label[r.label_error] += r.error
    assert all(k == v for k, v in label.items())
