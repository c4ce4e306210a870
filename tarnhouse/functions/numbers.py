"""Parse numeric strings. Malformed input returns null instead of raising an error.

A plain cast is too permissive: it accepts values such as `1d`, `NaN` and `0x1p3`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.text import is_full_match

# Example matches, in order: -12, 1.2e+03, 1,234.5 and the European-format price 1.234,56.
INTEGER = r"[+-]?[0-9]+"
DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?"
GROUPED_NUMBER_PATTERN = r"[+-]?[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?"
EUROPEAN_PRICE_PATTERN = r"(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})+)(?:,[0-9]{2})?"

FLOAT32_MAX = 2.0**128 - 2.0**104


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer, returning null if it overflows `data_type`."""
    return F.when(is_full_match(text, INTEGER), text.try_cast(data_type))


def parse_decimal(text: Column, data_type: str = "double") -> Column:
    """Parse a decimal number with optional padding, sign, fraction and exponent to the nearest `data_type` value."""
    return F.when(is_full_match(text, f" *{DECIMAL} *"), text.try_cast(data_type))


def parse_amount(text: Column) -> Column:
    """Parse an amount with optional comma thousands separators, rounding half away from zero to two decimal places."""
    is_amount = is_full_match(
        text, f"{DECIMAL}|{GROUPED_NUMBER_PATTERN}(?:[eE][+-]?[0-9]+)?"
    )
    normalized = F.replace(text, F.lit(","))
    # Rounding a value with a very large negative exponent overflows, even inside `try_cast`.
    is_near_zero = F.abs(normalized.try_cast("double")) < 0.001
    return F.when(
        is_amount,
        F.when(is_near_zero, "0").otherwise(normalized).try_cast("decimal(18,2)"),
    )


def parse_european_price(text: Column) -> Column:
    """Parse a price with optional dot thousands separators and an optional decimal comma followed by two digits."""
    return F.when(
        is_full_match(text, EUROPEAN_PRICE_PATTERN),
        F.translate(text, ",.", ".").try_cast("decimal(18,2)"),
    )


def is_exact_float32(integer_text: Column) -> Column:
    """Check whether an integer string is exactly representable as a 32-bit float.

    Floats can have 39 digits, one more than the maximum decimal precision. The nearest float is therefore rebuilt
    as mantissa * 2^exponent in two parts (leading digits and last digit), then compared with the input digits.
    """
    digits = F.regexp_replace(integer_text, r"\A[+-]?0*", "")
    nearest_float = F.least(digits.try_cast("float").cast("double"), F.lit(FLOAT32_MAX))
    exponent = F.greatest(F.floor(F.log2(nearest_float)) - 24, F.lit(0)).cast("int")
    mantissa = (nearest_float / F.pow(2.0, exponent)).cast("decimal(9,0)")
    powers_of_two = ", ".join(
        f"struct({2**n // 10}BD AS high, {2**n % 10} AS low)" for n in range(105)
    )
    power = F.get(F.expr(f"array({powers_of_two})"), exponent)
    low = (mantissa * power["low"]).cast("bigint")
    high = mantissa * power["high"] + F.floor(low / 10)
    is_within_precision = (F.length(integer_text) <= 7) | (F.length(digits) <= 7)
    return is_within_precision | (
        digits == F.concat(high.cast("string"), (low % 10).cast("string"))
    )


def sum_amounts(amount: Column | str) -> Column:
    """Sum monetary amounts as `decimal(28,2)` so that repeated aggregation does not widen the type."""
    return F.sum(amount).cast("decimal(28,2)")
