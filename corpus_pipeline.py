"""Prepares a training corpus: toxic documents and near copies go, personal data is
masked, sources are interleaved to their weights, and the texts become piece ids.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame, which ``run``
writes to the shared work folder and reads back for the next one. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropgap.llm.common import read_corpus_table, written
from cropgap.llm.mixing import in_mixed_order, mix_sources
from cropgap.llm.personal_data import find_personal_data, fit_span_model, redact
from cropgap.llm.pieces import encode_pieces, piece_model
from cropgap.llm.simhash import near_duplicate_groups
from cropgap.llm.toxicity import fit_toxicity, score_toxicity

TOXIC = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the documents whose toxicity is below ``TOXIC``."""
    model = fit_toxicity(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "labels"))
    return score_toxicity(docs, model).where(F.col("toxicity") < TOXIC).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps of each near-duplicate group the document with the smallest id."""
    firsts = near_duplicate_groups(docs.select("doc_id", "text")).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(firsts, "doc_id", "left_semi").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data with marks and counts the characters anew."""
    masked = redact(find_personal_data(docs, fit_span_model(docs)))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts the documents in an order that follows the sources' target weights."""
    return in_mixed_order(mix_sources(docs)).select(docs.columns)


def in_written_order(docs: DataFrame) -> DataFrame:
    """``docs``, read from files that one sorted write made, with ``position`` and sorted by it.

    Files are read in any order, so the position comes from the number in a file's
    name and the row's place in the file. It rises with the written order, with gaps
    between files.
    """
    name = F.col("_metadata.file_name")
    # A task's number and, if it wrote several files, the file's number: part-00012-...-c003.
    part, file = (F.regexp_extract(name, p, 1).cast("long") for p in (r"^part-(\d+)", r"-c(\d+)\."))
    position = F.shiftleft(part, 40) + F.shiftleft(F.coalesce(file, F.lit(0)), 32) + F.col("_metadata.row_index")
    return docs.withColumn("position", position).orderBy("position")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of each document, in the order in which ``docs`` was written, with its ``position``."""
    ordered = in_written_order(docs).select("doc_id", "source", "text", "position")
    return encode_pieces(ordered, piece_model()).select("doc_id", "source", "ids", "position")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared corpus of a data folder: ``(doc_id, source, ids, position)``, in mixed order."""
    docs = read_corpus_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
