"""Declared schemas and the single list of model features.

Schemas are declared once here and never inferred.
"""

from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()


def struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


REPORT_LINES = struct(("file_name", S), ("line_no", I), ("category", S), ("crop", S), ("msp", S),
                      ("kharif_price", S), ("kharif_arrival", S), ("rabi_price", S),
                      ("rabi_arrival", S))
REPORT_MANIFEST = struct(("file_name", S), ("year", S), ("received_at", T.TimestampType()))
CROP_CATEGORIES = struct(("crop", S), ("category", S))
DIESEL_PRICES = struct(("year", S), ("diesel_price", D))
PRICE_REQUESTS = struct(("request_id", L), ("received_at", T.TimestampType()),
                        ("submitted_at", T.TimestampType()), ("crop", S), ("category", S),
                        ("season", S), ("year", S), ("arrival_volume", S), ("diesel_price", S),
                        ("msp", S))
EXPLORER_REQUESTS = struct(("query_id", L), ("issued_at", T.TimestampType()), ("crop", S),
                           ("season", S), ("year", S), ("category", S), ("sort_by", S),
                           ("sort_dir", S), ("page", S), ("page_size", S))

# Numeric report cells, in column order 3..7 of a report line.
NUMERIC_CELLS = ["msp", "kharif_price", "kharif_arrival", "rabi_price", "rabi_arrival"]

# The two seasons of a report line, with the columns that hold their price and arrival.
SEASONS = [("Kharif", "kharif_price", "kharif_arrival"), ("Rabi", "rabi_price", "rabi_arrival")]
SEASON_NAMES = [s for s, _, _ in SEASONS]

OBSERVATIONS = struct(("file_name", S), ("line_no", I), ("year", S), ("crop", S), ("category", S),
                      ("season", S), ("msp", D), ("market_price", D), ("arrival_volume", D),
                      ("diesel_price", D), ("broker_margin_pct", D), ("year_int", I))
OBS_KEY = ["file_name", "line_no", "season"]

# Model inputs, in the one order every step uses.
FEATURES = ["crop_enc", "category_enc", "season_enc", "year_int", "arrival_volume_scaled",
            "diesel_price_scaled", "msp_scaled", "low_supply_flag"]
TARGET = "market_price"
LABEL_DIMENSIONS = ["crop", "category", "season"]
SCALED = [("arrival_volume", "arrival_volume_scaled"), ("diesel_price", "diesel_price_scaled"),
          ("msp", "msp_scaled")]

FEATURE_TABLE = struct(("file_name", S), ("line_no", I), ("season", S), ("crop_enc", I),
                       ("category_enc", I), ("season_enc", I), ("year_int", I),
                       ("arrival_volume_scaled", D), ("diesel_price_scaled", D), ("msp_scaled", D),
                       ("low_supply_flag", I), ("market_price", D), ("is_test", B))

SCORED = struct(("file_name", S), ("line_no", I), ("season", S), ("year", S), ("crop", S), ("category", S), ("msp", D),
                ("market_price", D), ("arrival_volume", D), ("diesel_price", D),
                ("broker_margin_pct", D), ("year_int", I), ("crop_enc", I), ("category_enc", I),
                ("season_enc", I), ("low_supply_flag", I), ("arrival_volume_scaled", D),
                ("diesel_price_scaled", D), ("msp_scaled", D), ("is_test", B),
                ("predicted_market_price", D), ("predicted_margin", D), ("residual", D))
