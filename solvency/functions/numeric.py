"""Column expressions for guarded arithmetic and vendor number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, such as
# "-1250000", "12.5", ".5" or "1.2837741e+10".
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Infinity spelled "inf" or "infinity" in any case, with an optional sign.
INFINITY_PATTERN = r"^[+-]?([iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])$"
# Leading or trailing white space.
EDGE_SPACE_PATTERN = r"^\s+|\s+$"


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, or 0.0 when the denominator is zero.

    A null denominator or numerator gives null. The guard keeps ANSI mode from
    raising on a zero divisor, which ``try_divide`` would turn into null.
    """
    return F.when(denominator == 0, F.lit(0.0)).otherwise(numerator / denominator)


def trim_space(text: Column) -> Column:
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")


def is_readable_amount(text: Column) -> Column:
    """True when the trimmed text is a number the load can read."""
    t = trim_space(text)
    return t.rlike(DECIMAL_PATTERN) | t.rlike(INFINITY_PATTERN)


def parse_amount(text: Column) -> Column:
    """Vendor amount text to a double.

    Trimmed decimal text is cast; an infinity spelling is signed infinity;
    null, empty, NaN and anything else (such as "1,250,000" or "n/a") is 0.0.
    """
    t = trim_space(text)
    return (
        F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
        .when(t.rlike(INFINITY_PATTERN),
              F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .otherwise(F.lit(0.0))
    )


def zero_fill(value: Column) -> Column:
    """Missing or NaN becomes 0.0; infinities pass through."""
    return F.coalesce(F.nanvl(value, F.lit(0.0)), F.lit(0.0))


def null_if_nan(value: Column) -> Column:
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)
