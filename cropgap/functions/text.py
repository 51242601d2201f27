"""Text column expressions: price notes and margin labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cropgap.functions.numbers import col_, round_even

VERDICT_BELOW = "Below support price."
VERDICT_AT_OR_ABOVE = "At or above support price."
# Numbers below this are written by a cast, which is several times faster than a format string.
PLAIN = 1e15


def whole_rupees(c) -> Column:
    """A price rounded to whole rupees, ties to even, written without separators."""
    v = round_even(c, 0)
    return F.when(F.abs(v) < PLAIN, v.cast("long").cast("string")).otherwise(F.format_string("%.0f", v))


def one_decimal(c) -> Column:
    """A value already rounded to one place, written with exactly one decimal."""
    v = col_(c) + F.lit(0.0)
    return F.when(F.abs(v) < PLAIN, v.cast("decimal(17,1)").cast("string")).otherwise(F.format_string("%.1f", v))


def price_note(price, msp, margin) -> Column:
    """'Price Rs P per quintal is M% above|below the support price of Rs S per quintal. V'.

    M is the absolute margin rounded to 2 places and then to 1. A margin of
    exactly 0 reads 'below' but gets the at-or-above verdict.
    """
    m = col_(margin)
    m1 = round_even(round_even(F.abs(m), 2), 1)
    direction = F.when(m > 0, F.lit("above")).otherwise(F.lit("below"))
    verdict = F.when(m < 0, F.lit(VERDICT_BELOW)).otherwise(F.lit(VERDICT_AT_OR_ABOVE))
    return F.concat(
        F.lit("Price Rs "), whole_rupees(price), F.lit(" per quintal is "), one_decimal(m1),
        F.lit("% "), direction, F.lit(" the support price of Rs "), whole_rupees(msp),
        F.lit(" per quintal. "), verdict)


def signed_percent_label(c) -> Column:
    """'+12.3%', '0.0%' or '-4.0%': one decimal, a plus sign only above zero."""
    v = round_even(c, 1)
    return F.when(v.isNotNull(), F.concat(F.when(v > 0, F.lit("+")).otherwise(F.lit("")), one_decimal(v), F.lit("%")))
