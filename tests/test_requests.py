"""Request scoring agrees with the scored observations, and validation lists every fault."""

from pyspark.sql import functions as F
from cropgap.functions.numbers import round_even


def test_unchanged_requests_score_as_sent(spark, small_dir):
    from cropgap.plans import serving
    filled = serving.autofill_and_score_requests(spark, small_dir).where(~F.col("autofilled"))
    plain = serving.score_price_requests(spark, small_dir)
    cols = ["request_id", "predicted_market_price", "predicted_margin", "confidence_note"]
    a = {r.request_id: tuple(r) for r in filled.select(*cols).collect()}
    b = {r.request_id: tuple(r) for r in plain.select(*cols).collect()}
    assert a and all(b[k] == v for k, v in a.items())
