"""Model features: label codes, the low-supply threshold, the split and min-max scaling.

Only fitted state comes back to the driver: one median, six scaling bounds.
Label codes stay a (small) DataFrame that is joined, after a size check, by
broadcast. The split and the folds are hashes of each row's own key, so they
do not depend on partitioning, row order or the other rows.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropgap import schemas
from cropgap.functions.numbers import round_even
from cropgap.operators.lookups import broadcast_if_small
from cropgap.operators.ranking import rank_rows
from cropgap.operators.reports import dimension_values
from cropgap.operators.stats import exact_median

DEFAULT_SEED = 42
TEST_FRACTION = 0.2
N_FOLDS = 5


def label_code_tables(obs: DataFrame) -> DataFrame:
    """``(dimension, label, code)``: 0-based code of each label in code-point order."""
    values = dimension_values(obs, schemas.LABEL_DIMENSIONS)
    ranked = rank_rows(values, ["value"], by=["dimension"], name="position")
    return ranked.select("dimension", F.col("value").alias("label"),
                         (F.col("position") - 1).cast("int").alias("code"))


def row_hash_unit(seed: int, salt: str, key: list[str] = schemas.OBS_KEY) -> F.Column:
    """A number in [0, 1) fixed by the row's key, the seed and a salt.

    It is the first 32 bits of an md5 of ``seed|salt|key...``, which SQL
    engines compute identically, so the split can be checked outside Spark.
    """
    text = F.concat_ws("|", F.lit(str(int(seed))), F.lit(salt), *[F.col(c).cast("string") for c in key])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return h.cast("double") / F.lit(float(2 ** 32))


def sql_row_hash_unit(seed: int, salt: str, key: list[str] = schemas.OBS_KEY) -> str:
    """:func:`row_hash_unit` as DuckDB SQL."""
    parts = " || '|' || ".join([f"'{int(seed)}'", f"'{salt}'"]
                               + [f"CAST({c} AS VARCHAR)" for c in key])
    return f"(CAST(('0x' || substr(md5({parts}), 1, 8)) AS BIGINT) / {float(2 ** 32)})"


def test_mark(seed: int = DEFAULT_SEED, fraction: float = TEST_FRACTION) -> F.Column:
    """True for about ``fraction`` of rows, chosen by a hash of the row key and the seed."""
    return row_hash_unit(seed, "split") < F.lit(fraction)


def fold_number(seed: int = DEFAULT_SEED, folds: int = N_FOLDS) -> F.Column:
    """Cross-validation fold 1..folds, from a hash salted differently from the split."""
    return (F.floor(row_hash_unit(seed, "fold") * F.lit(folds)) + 1).cast("int")


@dataclass
class FeatureState:
    """What scoring needs besides the label codes: the supply threshold and scaling bounds."""

    arrival_median: float | None
    bounds: dict = field(default_factory=dict)   # column -> [lo, hi] over training rows
    seed: int = DEFAULT_SEED
    set_aside: int = 0

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "FeatureState":
        return FeatureState(**json.loads(text))


def usable(obs: DataFrame) -> DataFrame:
    """Observations with every feature input present."""
    return obs.where(F.col("diesel_price").isNotNull() & F.col("year_int").isNotNull()
                     & F.col("category").isNotNull())


def encode_labels(df: DataFrame, codes: DataFrame, unseen_code: int | None = None) -> DataFrame:
    """Add ``crop_enc``, ``category_enc`` and ``season_enc`` by exact label lookup.

    With ``unseen_code`` set, a label without a code gets it and ``unseen_label``
    marks the row; otherwise the code stays null.
    """
    out = df.withColumn("__unseen", F.lit(False)) if unseen_code is not None else df
    for dim in schemas.LABEL_DIMENSIONS:
        table = broadcast_if_small(codes.where(F.col("dimension") == dim)
                                   .select(F.col("label").alias(f"__{dim}_label"),
                                           F.col("code").alias(f"__{dim}_code")))
        out = out.join(table, F.col(dim) == F.col(f"__{dim}_label"), "left")
        enc = F.col(f"__{dim}_code")
        if unseen_code is not None:
            out = out.withColumn("__unseen", F.col("__unseen") | enc.isNull())
            enc = F.coalesce(enc, F.lit(unseen_code))
        out = out.withColumn(f"{dim}_enc", enc.cast("int")).drop(f"__{dim}_label", f"__{dim}_code")
    if unseen_code is not None:
        out = out.withColumnRenamed("__unseen", "unseen_label")
    return out


def scale_expr(col: str, lo: float, hi: float) -> F.Column:
    """(x - lo) / (hi - lo), dividing by 1 when the column was constant; not clipped."""
    span = (hi - lo) if hi != lo else 1.0
    return (F.col(col) - F.lit(float(lo))) / F.lit(float(span))


def apply_state(encoded: DataFrame, state: FeatureState) -> DataFrame:
    """Add the low-supply flag and the three scaled columns from fitted state."""
    flag = (F.col("arrival_volume") < F.lit(state.arrival_median)).cast("int")
    out = encoded.withColumn("low_supply_flag", F.coalesce(flag, F.lit(0)))
    for src, dst in schemas.SCALED:
        lo, hi = state.bounds[src]
        out = out.withColumn(dst, scale_expr(src, lo, hi))
    return out


def fit_feature_state(obs: DataFrame, seed: int = DEFAULT_SEED,
                      split: bool = True) -> tuple[DataFrame, FeatureState]:
    """Fit label codes (all observations), the arrival median (all observations) and the
    scaling bounds (training rows with every feature present; all such rows without ``split``)."""
    codes = label_code_tables(obs)
    median, _ = exact_median(obs, "arrival_volume")
    ok = usable(obs)
    train = ok.where(~test_mark(seed)) if split else ok
    aggs = []
    for src, _ in schemas.SCALED:
        aggs += [F.min(src).alias(f"{src}_lo"), F.max(src).alias(f"{src}_hi")]
    row = train.agg(*aggs, F.count(F.lit(1)).alias("n")).first()
    if not row["n"]:
        raise ValueError("no training rows with complete features")
    bounds = {src: [row[f"{src}_lo"], row[f"{src}_hi"]] for src, _ in schemas.SCALED}
    state = FeatureState(arrival_median=median, bounds=bounds, seed=seed)
    return codes, state


def encoded_observations(obs: DataFrame, codes: DataFrame, state: FeatureState) -> DataFrame:
    """Usable observations with all observation columns, the features and ``is_test``."""
    enc = encode_labels(usable(obs), codes)
    enc = apply_state(enc, state).withColumn("is_test", test_mark(state.seed))
    return enc


def feature_columns(wide: DataFrame) -> DataFrame:
    """The published feature table columns, in order."""
    return wide.select(*schemas.FEATURE_TABLE.fieldNames())


def count_set_aside(obs: DataFrame) -> int:
    """Observations left out of the feature table for a missing feature input."""
    return obs.where(F.col("diesel_price").isNull() | F.col("year_int").isNull()
                     | F.col("category").isNull()).count()


def normalize_feature_values(features: DataFrame) -> DataFrame:
    """Each feature value rescaled to [0, 1] over all rows: (x - lo) / (hi - lo + 1e-9), 3 places.

    The bounds are one global aggregate (one row), broadcast back to the rows.
    """
    long = features.select(*schemas.OBS_KEY, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x"))
        for f in schemas.FEATURES])))
    bounds = long.groupBy("feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    return (long.join(F.broadcast(bounds), "feature")
            .select(*schemas.OBS_KEY, "feature",
                    round_even((F.col("x") - F.col("lo")) / (F.col("hi") - F.col("lo") + F.lit(1e-9)),
                               3).alias("feature_val")))


def save_state(spark: SparkSession, path: str, codes: DataFrame, state: FeatureState) -> None:
    """Write the code tables as Parquet and the scalar state as one JSON document."""
    codes.write.mode("overwrite").parquet(f"{path}/label_codes")
    spark.range(1, numPartitions=1).select(F.lit(state.to_json()).alias("state")) \
        .write.mode("overwrite").text(f"{path}/feature_state")


def load_state(spark: SparkSession, path: str) -> tuple[DataFrame, FeatureState]:
    codes = spark.read.schema("dimension string, label string, code int") \
        .parquet(f"{path}/label_codes")
    text = spark.read.text(f"{path}/feature_state").first()[0]
    return codes, FeatureState.from_json(text)


# Reference SQL (DuckDB) over the input tables; tests compare the feature steps with it.

def _feature_cte(seed: int = DEFAULT_SEED) -> str:
    from cropgap.operators.ingest import OBSERVATIONS_CTE

    scaled = []
    for src, dst in schemas.SCALED:
        scaled.append(f"(u.{src} - b.{src}_lo) / (CASE WHEN b.{src}_hi = b.{src}_lo THEN 1.0 "
                      f"ELSE b.{src}_hi - b.{src}_lo END) AS {dst}")
    return f"""{OBSERVATIONS_CTE},
codes AS (
  SELECT dimension, value AS label,
         CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT 'crop' AS dimension, crop AS value FROM obs WHERE crop IS NOT NULL
        UNION SELECT DISTINCT 'category', category FROM obs WHERE category IS NOT NULL
        UNION SELECT DISTINCT 'season', season FROM obs WHERE season IS NOT NULL)
), med AS (
  SELECT median(arrival_volume) AS arrival_median FROM obs
), usable AS (
  SELECT o.*, {sql_row_hash_unit(seed, 'split')} < {TEST_FRACTION} AS is_test FROM obs o
  WHERE diesel_price IS NOT NULL AND year_int IS NOT NULL AND category IS NOT NULL
), b AS (
  SELECT {", ".join(f"min({s}) AS {s}_lo, max({s}) AS {s}_hi" for s, _ in schemas.SCALED)}
  FROM usable WHERE NOT is_test
), feat AS (
  SELECT u.*, cc.code AS crop_enc, ca.code AS category_enc, cs.code AS season_enc,
         CAST(coalesce(u.arrival_volume < (SELECT arrival_median FROM med), false) AS INTEGER)
           AS low_supply_flag,
         {", ".join(scaled)}
  FROM usable u CROSS JOIN b
  JOIN codes cc ON cc.dimension = 'crop' AND cc.label = u.crop
  JOIN codes ca ON ca.dimension = 'category' AND ca.label = u.category
  JOIN codes cs ON cs.dimension = 'season' AND cs.label = u.season
)"""


FEATURE_CTE = _feature_cte()
LABEL_CODE_TABLES_SQL = f"WITH {FEATURE_CTE} SELECT * FROM codes"
BUILD_FEATURE_TABLE_SQL = (f"WITH {FEATURE_CTE} SELECT "
                           f"{', '.join(schemas.FEATURE_TABLE.fieldNames())} FROM feat")
TRAIN_TEST_SPLIT_SQL = f"WITH {FEATURE_CTE} SELECT file_name, line_no, season, is_test FROM feat"

_long_features = " UNION ALL ".join(
    f"SELECT file_name, line_no, season, '{f}' AS feature, CAST({f} AS DOUBLE) AS x FROM feat"
    for f in schemas.FEATURES)
NORMALIZE_FEATURE_VALUES_SQL = f"""WITH {FEATURE_CTE},
long_f AS ({_long_features}),
lb AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM long_f GROUP BY feature)
SELECT file_name, line_no, season, feature,
       (round_even((x - lo) / (hi - lo + 1e-9) * 1000.0, 0) / 1000.0 + 0.0) AS feature_val
FROM long_f JOIN lb USING (feature)"""
