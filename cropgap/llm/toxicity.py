"""Toxicity scores from a factorization machine over hashed terms.

A document is a bag of hashed terms: its distinct lower-cased words and the
first letters of each longer word, so that inflected and compound forms share
weight. The model adds a bias, one weight per term, and the inner products of
the terms' factor vectors, which lets a pair of terms (an insult and the group
it is aimed at) count for more than the two alone.

Fitting reads a bounded sample of labelled rows (``max_rows``) in one task and
returns the weights, whose size is fixed by ``bits`` and ``factors``. Scoring is
a narrow pass over the documents: each Arrow batch encodes its words once per
distinct word, so no row is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from cropgap.llm.common import read_corpus_table, text_slices

PREFIXES = (4, 5, 6)
# Terms in fewer training documents than this get no weight: they would only memorise those documents.
MIN_DOCS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of a fitted machine: ``bias``, ``weight[term]`` and ``factor[term, f]``."""

    bits: int
    bias: float
    weight: np.ndarray
    factor: np.ndarray


def word_terms(word: str, bits: int) -> list[int]:
    """The hashed terms of one lower-cased word: the word and its leading letters."""
    mask = (1 << bits) - 1
    terms = [zlib.crc32(word.encode()) & mask]
    terms += [zlib.crc32(f"{word[:n]}-".encode()) & mask for n in PREFIXES if len(word) > n]
    return terms


def batch_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Distinct words per document as ``(row, word code)`` pairs, and the words behind the codes.

    A null text has no words.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    split = pc.split_pattern_regex(lowered, r"[^\p{L}]+")
    if isinstance(split, pa.ChunkedArray):
        split = split.combine_chunks()
    words = pc.list_flatten(split).dictionary_encode()
    codes = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    rows = pc.list_parent_indices(split).to_numpy(zero_copy_only=False).astype(np.int64)
    size = max(len(words.dictionary), 1)
    pairs = np.unique(rows * size + codes)
    names = words.dictionary.to_pylist()
    if "" in names:
        pairs = pairs[pairs % size != names.index("")]
    return pairs // size, pairs % size, names


def document_terms(texts: pa.Array, bits: int, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text as ``(row, term)`` pairs in row order.

    ``known`` keeps only the terms that it marks. Each distinct word of the
    batch is hashed once.
    """
    rows, codes, names = batch_words(texts)
    terms = [word_terms(w, bits) for w in names]
    flat = np.fromiter((x for t in terms for x in t), np.int64)
    owner = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    if known is not None:
        keep = known[flat]
        flat, owner = flat[keep], owner[keep]
    starts = np.searchsorted(owner, np.arange(len(terms) + 1))
    many = np.diff(starts)[codes]
    ends = np.cumsum(many)
    at = np.repeat(starts[codes] - ends + many, many) + np.arange(ends[-1] if len(ends) else 0)
    pairs = np.unique((np.repeat(rows, many) << bits) | flat[at])
    return pairs >> bits, pairs & ((1 << bits) - 1)


def _sum_by(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(rows, weights=values, minlength=n)


def _logits(owner: np.ndarray, terms: np.ndarray, n: int, bias: float, weight: np.ndarray,
            factor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scores before the logistic function, with each document's factor sums and each term's factors."""
    v = factor[terms]
    sums = np.stack([_sum_by(owner, v[:, f], n) for f in range(v.shape[1])], 1)
    pairs = 0.5 * ((sums ** 2).sum(1) - _sum_by(owner, (v ** 2).sum(1), n))
    return bias + _sum_by(owner, weight[terms], n) + pairs, sums, v


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def score_texts(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability of a toxic label for each text; one without known terms scores by the bias alone."""
    rows, terms = document_terms(texts, model.bits, model.weight != 0)
    return _probability(_logits(rows, terms, len(texts), model.bias, model.weight, model.factor)[0])


def train(batches: Iterator[tuple[pa.Array, np.ndarray]], bits: int = 18, factors: int = 4, epochs: int = 16,
          rate: float = 0.1, decay: float = 1e-3, seed: int = 7) -> ToxicityModel:
    """Fit by minibatch gradient steps on the logistic loss, scaled per weight (AdaGrad).

    ``batches`` gives texts with their labels. Without any the model scores
    every text with the bias, one half.
    """
    docs, labels = [], []
    for texts, toxic in batches:
        rows, terms = document_terms(texts, bits)
        docs += np.split(terms.astype(np.int32), np.searchsorted(rows, np.arange(1, len(texts))))
        labels.append(toxic)
    n, labels = len(docs), np.concatenate([np.zeros(0), *labels])
    seen = np.zeros(1 << bits, np.int64)
    for terms in docs:
        seen[terms] += 1
    known = np.flatnonzero(seen >= MIN_DOCS)
    place, size = np.full(1 << bits, -1), len(known)
    place[known] = np.arange(size)
    docs = [place[terms][place[terms] >= 0] for terms in docs]
    rng = np.random.default_rng(seed)
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if n else 0.5
    bias, seen_bias = float(np.log(share / (1 - share))), 1e-2
    weight, factor = np.zeros(size), rng.normal(0, 0.01, (size, factors))
    seen_w, seen_f = np.full(size, 1e-3), np.full((size, factors), 1e-3)
    for _ in range(epochs):
        order = rng.permutation(n)
        for pick in (order[lo:lo + 64] for lo in range(0, n, 64)):
            flat = np.concatenate([docs[i] for i in pick])
            owner = np.repeat(np.arange(len(pick)), [len(docs[i]) for i in pick])
            logit, sums, v = _logits(owner, flat, len(pick), bias, weight, factor)
            off = (_probability(logit) - labels[pick]) / len(pick)
            g = _sum_by(flat, off[owner], size) + decay * weight
            seen_w += g * g
            weight -= rate * g / np.sqrt(seen_w)
            pull = off[owner][:, None] * (sums[owner] - v)
            g = np.stack([_sum_by(flat, pull[:, f], size) for f in range(factors)], 1) + decay * factor
            seen_f += g * g
            factor -= 0.2 * rate * g / np.sqrt(seen_f)
            seen_bias += off.sum() ** 2
            bias -= rate * off.sum() / np.sqrt(seen_bias)
    whole, vectors = np.zeros(1 << bits), np.zeros((1 << bits, factors))
    whole[known], vectors[known] = weight, factor
    return ToxicityModel(bits, float(bias), whole, vectors)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 16_000) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``.
    Rows with a null id or label are not used. The sample's size is fixed, so
    one task holds it however large the corpus is.
    """
    sample = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
              .groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = train((b.column("text"), b.column("toxic").to_numpy()) for b in text_slices(batches))
        yield pa.RecordBatch.from_pydict({
            "bias": [model.bias], "weight": [model.weight.astype("<f4").tobytes()],
            "factor": [model.factor.astype("<f4").tobytes()], "bits": [model.bits]})

    # The order of the steps decides the weights, so the one task sorts its rows.
    rows = rows.repartition(1).sortWithinPartitions("doc_id", "text").select("text", "toxic")
    got = rows.mapInArrow(fit, "bias double, weight binary, factor binary, bits long").first()
    if got is None:
        return train(iter(()))
    weight = np.frombuffer(bytes(got["weight"]), "<f4")
    return ToxicityModel(got["bits"], got["bias"], weight,
                         np.frombuffer(bytes(got["factor"]), "<f4").reshape(len(weight), -1))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, the probability of a toxic label, from each whole ``text``.

    Null and empty texts score by the model's bias alone. An input column named
    ``toxicity`` is replaced.
    """
    docs = docs.drop("toxicity")
    kept = StructType([*docs.schema.fields, StructField("toxicity", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.append_column("toxicity", pa.array(score_texts(batch.column("text"), model), pa.float64()))

    return docs.mapInArrow(score, kept)


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labels.

    Documents whose ``crc32(doc_id) % 4`` is 2 are held out of the fit.
    """
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = read_corpus_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(~held_out))
    return (score_toxicity(docs, model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= threshold).cast("int").alias("predicted")))
