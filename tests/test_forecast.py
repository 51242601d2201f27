"""Next year's prices: hand-made inputs, and equality with requests of the same values."""

from statistics import median

import numpy as np

from cropgap.operators import forecast

ROWS = "file_name string, line_no int, crop string, season string, category string, year_int int, msp double, arrival_volume double"


def test_inputs_of_the_coming_year(spark):
    rows = spark.createDataFrame([
        ("f", 1, "rice", "Rabi", "b", 2023, 10.0, 1.0), ("f", 2, "rice", "Rabi", "a", 2023, 10.0, 4.0),
        ("f", 3, "rice", "Kharif", "a", 2023, 12.0, 7.0), ("f", 4, "rice", "Rabi", "z", 2022, 99.0, 50.0)], ROWS)
    diesel = spark.createDataFrame([("2023-24", 80.0), ("2024", 90.0), ("2024-25", 91.0), ("2025-26", 99.0), ("x", 1.0)],
                                   "year string, diesel_price double")
    got = sorted(map(tuple, forecast.coming_year(rows, rows, diesel).collect()))
    assert got == [("rice", "Kharif", "a", 2024, 10.0, 7.0, 91.0), ("rice", "Rabi", "a", 2024, 10.0, 2.5, 91.0)]
    assert forecast.coming_year(rows.limit(0), rows, diesel).count() == 0


def test_medians_equal_plain_ones(spark):
    rng = np.random.default_rng(1)
    rows = [(f"k{k}", float(v)) for k in range(6) for v in rng.integers(0, 9, int(rng.integers(1, 40)))] + [("k0", None), ("none", None)]
    got = dict(map(tuple, forecast.median_by(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()))
    assert got == {f"k{k}": median(v for name, v in rows if name == f"k{k}" and v is not None) for k in range(6)}
