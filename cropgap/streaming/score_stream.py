"""Prediction requests read as a stream and scored with the saved model.

Client retries repeat a request exactly, in the same or a later file, and files
may come in any order of receipt time. De-duplication therefore keeps every
``request_id``, and no first delivery is dropped however late it is. That state
grows with the number of requests, so RocksDB holds it on disk. Each micro-batch
writes its results and its quarantine under its batch id, replacing what a replay of
that batch wrote before, so a restart never duplicates rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cropgap.operators import requests as req
from cropgap.plans import modeling, training
from cropgap.session import run_path
from cropgap.streaming.source import keep_state_on_disk, table_stream

RESULT_SCHEMA = (
    "request_id bigint, crop string, category string, season string, year string, "
    "arrival_volume double, diesel_price double, msp double, year_int int, unseen_label boolean, "
    "low_supply_active boolean, predicted_market_price double, predicted_margin double, "
    "confidence_note string")


def start_scoring(spark: SparkSession, folder: str, model_path: str, out: str, checkpoint: str,
                  available_now: bool = True, files_per_batch: int | None = 1):
    """Start (or resume) scoring the request stream; returns the running query.

    Sets the session's state store to RocksDB.
    """
    model, codes, state = training.load_model(spark, model_path)
    codes = codes.cache()
    keep_state_on_disk(spark)
    unique = table_stream(spark, folder, "price_requests", files_per_batch).dropDuplicates(["request_id"])

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        checked = req.validate(batch)
        checked.where("valid") \
            .transform(lambda v: req.score(v, model, codes, state)) \
            .write.mode("overwrite").parquet(f"{out}/results/batch={batch_id}")
        checked.where("not valid") \
            .write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    writer = (unique.writeStream.foreachBatch(score_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_score_price_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole request stream that is available, then return every result row."""
    model_path = training.saved_model(spark, folder, modeling.PRESET)
    model_key = os.path.basename(os.path.dirname(model_path))
    out = run_path(spark, folder, "streams", model_key, "request_scores")
    checkpoint = run_path(spark, folder, "streams", model_key, "request_scores_checkpoint")
    query = start_scoring(spark, folder, model_path, out, checkpoint, files_per_batch=None)
    query.awaitTermination()
    results = spark.read.schema(RESULT_SCHEMA).parquet(f"{out}/results")
    return results.select(*[f.split(" ")[0] for f in RESULT_SCHEMA.split(", ")])
