"""Numeric column expressions: cell parsing, margins, years and rounding.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace when labels and cells are trimmed: the
# Unicode white-space set (ASCII controls \t \n \v \f \r and the file, group,
# record and unit separators, space, next line, no-break space, ogham space,
# the en quad to hair space range, line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space).
# Written with \x{..} escapes, which Java and RE2 regular expressions share.
WHITESPACE_CLASS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
STRIP_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
# The same characters one by one: trimming by a list is several times faster than by a pattern.
WHITESPACE = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# A decimal number: optional sign, digits with an optional point and fraction
# (or a point and digits), then an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A base-10 integer with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

INF = float("inf")


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing Unicode whitespace; case is kept."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def finite_or_null(v: Column) -> Column:
    """NaN and infinities become null.

    The remainder by infinity is the number itself if it is finite, else NaN. So ``v``, which
    may be costly, is evaluated once.
    """
    return F.nanvl(v % F.lit(INF), F.lit(None).cast("double"))


def parse_decimal_text(c) -> Column:
    """Trimmed text that is a finite decimal number, as a double; anything else is null."""
    t = strip_space(c)
    return finite_or_null(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")))


def parse_report_number(c) -> Column:
    """A report cell: trimmed, every comma removed, then a finite decimal number or null."""
    t = F.replace(strip_space(c), F.lit(","), F.lit(""))
    return finite_or_null(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")))


def parse_integer_text(c) -> Column:
    """Trimmed text that is an optionally signed base-10 integer, as an int; else null."""
    t = strip_space(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def parse_clamped_integer(c) -> Column:
    """Like :func:`parse_integer_text`, with values beyond the int range at its nearer end."""
    t = strip_space(c)
    wide = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("double"))
    clamped = F.least(F.greatest(wide, F.lit(-2.0 ** 31)), F.lit(2.0 ** 31 - 1))
    return F.when(wide.isNotNull(), clamped).cast("int")


def price_deviation(price, msp) -> Column:
    """Percent by which a price sits above (or below) its support price; null for a zero MSP."""
    return F.try_divide(col_(price) - col_(msp), col_(msp)) * F.lit(100.0)


def year_int(year) -> Column:
    """The integer before the first '-' of a year label: '2021-22' gives 2021, '2024' gives 2024."""
    return F.substring_index(col_(year), "-", 1).try_cast("int")


def round_even(c, places: int) -> Column:
    """Round to ``places`` decimals with ties to even, and turn -0 into 0."""
    scale = float(10 ** places)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


EXACT_SCALE = 6
# Below this, billions of values can be summed and scaled within 38 digits.
LARGEST_EXACT = 1e15


def exact_sum(c) -> Column:
    """Sum as an exact decimal, for means whose rounding must not depend on summation order."""
    return F.sum(col_(c).cast(f"decimal(38,{EXACT_SCALE})"))


def exact_mean_rounded(total, count, places: int) -> Column:
    """Round total / count to ``places`` decimals, ties to even, computed exactly.

    ``total`` is an :func:`exact_sum`, ``count`` the number of values summed.
    The quotient is formed with integer arithmetic, so a mean that lands on a
    rounding tie is recognised as one.
    """
    total, count = col_(total), col_(count)
    num = (F.abs(total) * F.lit(10 ** (EXACT_SCALE + places))).cast("decimal(38,0)")
    den = (count.cast("decimal(20,0)") * F.lit(10 ** EXACT_SCALE)).cast("decimal(38,0)")
    q = num.cast("decimal(38,0)") - (num % den)
    quotient = (q / den).cast("decimal(38,0)")
    twice_rem = (num % den) * F.lit(2)
    up = (F.when(twice_rem > den, F.lit(1))
          .when((twice_rem == den) & ((quotient % F.lit(2)) == F.lit(1)), F.lit(1))
          .otherwise(F.lit(0)))
    magnitude = (quotient + up).cast("double") / F.lit(float(10 ** places))
    return F.when(count > 0, F.signum(total) * magnitude + F.lit(0.0))


def exact_mean(c, places: int) -> Column:
    """Aggregate: the exact decimal mean of ``c`` rounded to ``places`` with ties to even.

    A group with a value too large for the decimal sum takes the mean of doubles.
    """
    c = col_(c)
    fits = F.abs(c) < F.lit(LARGEST_EXACT)
    exact = exact_mean_rounded(exact_sum(F.when(fits, c)), F.count(F.when(fits, c)), places)
    return F.when(F.max(F.abs(c)) >= F.lit(LARGEST_EXACT), F.avg(c)).otherwise(exact)


# The same rules as DuckDB SQL text, used by the SQL statements that test the
# Spark operators.

def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '{STRIP_PATTERN}', '', 'g')"


def sql_finite_decimal(text_expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({text_expr}, '{DECIMAL_PATTERN[1:-1]}') "
            f"AND isfinite(TRY_CAST({text_expr} AS DOUBLE)) THEN TRY_CAST({text_expr} AS DOUBLE) END")


def sql_report_number(expr: str) -> str:
    return sql_finite_decimal(f"replace({sql_strip(expr)}, ',', '')")


def sql_round_even(expr: str, places: int) -> str:
    scale = 10 ** places
    return f"(round_even(({expr}) * {scale}.0, 0) / {scale}.0 + 0.0)"


def sql_exact_mean(expr: str, places: int) -> str:
    total = f"sum(CAST({expr} AS DECIMAL(38,{EXACT_SCALE})))"
    num = f"(CAST(abs({total}) * {10 ** EXACT_SCALE} AS HUGEINT) * {10 ** places})"
    den = f"(CAST(count({expr}) AS HUGEINT) * {10 ** EXACT_SCALE})"
    q = f"({num} // {den})"
    r2 = f"(2 * ({num} % {den}))"
    up = f"(CASE WHEN {r2} > {den} THEN 1 WHEN {r2} = {den} AND {q} % 2 = 1 THEN 1 ELSE 0 END)"
    return (f"(CASE WHEN count({expr}) > 0 THEN sign({total}) * CAST({q} + {up} AS DOUBLE) "
            f"/ {10 ** places}.0 + 0.0 END)")
