"""Arithmetic with a defined result for every input, and strict number parsing."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulwire.functions.columns import ColumnOrName, as_column, let

INTEGER_PATTERN = r"[+-]?[0-9]++"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER_PARTS_PATTERN = r"([+-]?)([0-9]*+)\.?([0-9]*+)[eE]?(.*)"

# Leaves room in a 38-digit decimal for the guard digits needed for rounding.
_MAX_PARSED_PRECISION = 17
# Euclid's algorithm needs at most this many steps for 64-bit integers.
_MAX_GCD_ITERATIONS = 92


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is finite; false for null, NaN and infinities."""
    # Spark sorts NaN above infinity, so one comparison rules out NaN and both infinities.
    return F.coalesce(F.abs(as_column(value).cast("double")) < math.inf, F.lit(False))


def finite(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    number = as_column(value).cast("double")
    return F.when(F.abs(number) < math.inf, number)


def nan_to_null(value: ColumnOrName) -> Column:
    """Cast to double, replacing NaN with null."""
    return F.nanvl(as_column(value).cast("double"), F.lit(None).cast("double"))


def divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide as doubles, returning signed infinity for a non-zero value over zero and null for an undefined result."""
    numerator = as_column(dividend).cast("double")
    denominator = as_column(divisor).cast("double")
    return nan_to_null(
        F.when(denominator == 0, F.signum(numerator) * math.inf).otherwise(
            numerator / denominator
        )
    )


def _needs_floor_adjustment(value: ColumnOrName, divisor: Column) -> Column:
    """Return whether Spark's integer division, which truncates toward zero, exceeds the exact quotient."""
    remainder = F.try_mod(value, divisor)
    return (remainder != 0) & ((remainder < 0) != (divisor < 0))


def modulo(value: ColumnOrName, divisor: Column | int) -> Column:
    """Return the remainder with the sign of the divisor; null for a zero divisor."""
    divisor = F.lit(divisor)
    return F.try_mod(value, divisor) + F.when(
        _needs_floor_adjustment(value, divisor), divisor
    ).otherwise(0)


def floor_divide(value: ColumnOrName, divisor: Column | int) -> Column:
    """Compute exact floor division of integers or decimals; null for a zero divisor."""
    divisor = F.lit(divisor)
    return F.call_function(
        "div", as_column(value), F.nullifzero(divisor)
    ) - _needs_floor_adjustment(value, divisor).cast("int")


def truncate(value: ColumnOrName) -> Column:
    """Return the integer part, rounding toward zero."""
    return F.when(as_column(value) < 0, F.ceil(value)).otherwise(F.floor(value))


def clip(
    value: ColumnOrName, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clamp a value to optional lower and upper bounds, preserving nulls."""
    return F.when(
        F.isnotnull(value), F.greatest(F.least(value, F.lit(upper)), F.lit(lower))
    )


def strict_max(first: Column, second: Column) -> Column:
    """Return the greater value, or null if either is null (unlike ``greatest``, which skips nulls)."""
    return F.when(first.isNotNull() & second.isNotNull(), F.greatest(first, second))


def log_add_exp(first: Column, second: Column) -> Column:
    """Compute ``log(exp(first) + exp(second))`` without intermediate overflow."""
    abs_diff = F.when(first == second, 0.0).otherwise(F.abs(first - second))
    return strict_max(first, second) + F.log1p(F.exp(-abs_diff))


def sinc(value: ColumnOrName) -> Column:
    """Compute the normalized sinc function ``sin(pi * x) / (pi * x)``, defined as 1 at 0."""
    angle = as_column(value) * math.pi
    return F.when(angle == 0, 1.0).otherwise(F.sin(angle) / angle)


def is_close(
    value: Column, target: Column, rtol: float = 1e-5, atol: float = 1e-8
) -> Column:
    """Check ``abs(value - target) <= atol + rtol * abs(target)``. NaN never matches; infinity matches only itself."""
    within_tolerance = F.abs(value - target) <= atol + rtol * F.abs(target)
    return F.when(is_finite(value) & is_finite(target), within_tolerance).otherwise(
        (value == target) & ~F.isnan(value)
    )


def gcd(first: ColumnOrName, second: Column | int) -> Column:
    """Return the non-negative greatest common divisor of two integers."""

    def make_pair(a: Column, b: Column) -> Column:
        return F.struct(a.alias("a"), b.alias("b"))

    def euclid_step(state: Column, _: Column) -> Column:
        return F.when(state["b"] == 0, state).otherwise(
            make_pair(state["b"], state["a"] % state["b"])
        )

    num_steps = (
        2 * abs(second).bit_length() + 1
        if isinstance(second, int)
        else _MAX_GCD_ITERATIONS
    )
    initial_state = make_pair(
        as_column(first).cast("bigint"), F.lit(second).cast("bigint")
    ).cast("struct<a: bigint, b: bigint>")
    return F.abs(
        F.aggregate(F.array_repeat(F.lit(0), num_steps), initial_state, euclid_step)[
            "a"
        ]
    )


def lcm(first: ColumnOrName, second: Column | int) -> Column:
    """Return the non-negative least common multiple of two integers."""
    return F.abs(
        F.call_function(
            "div", as_column(first), F.greatest(gcd(first, second), F.lit(1))
        )
        * second
    )


def to_base(value: ColumnOrName, base: int) -> Column:
    """Format an integer in a base from 2 to 36, using a minus sign instead of two's complement."""
    decimal_text = as_column(value).cast("string")
    sign = F.when(decimal_text.startswith("-"), "-").otherwise("")
    return F.concat(sign, F.conv(F.ltrim(decimal_text, F.lit("-")), 10, base))


def _clean_numeric_string(text: ColumnOrName) -> Column:
    """Return the trimmed text if it is in decimal or scientific notation. Spark's cast also accepts "NaN" and "1d"."""
    return F.when(F.trim(text).rlike(rf"\A{NUMBER_PATTERN}\z"), F.trim(text))


def parse_double(text: ColumnOrName) -> Column:
    """Parse a string as a double; null if it is invalid or not finite."""
    return finite(_clean_numeric_string(text).try_cast("double"))


def parse_decimal(text: ColumnOrName, precision: int, scale: int) -> Column:
    """Parse a string as a decimal, rounding half to even; null on invalid input or overflow."""
    if precision > _MAX_PARSED_PRECISION:
        raise ValueError(f"precision must be at most {_MAX_PARSED_PRECISION}")
    number = _clean_numeric_string(text)
    max_digits = precision + 2
    truncated = F.when(F.length(text) <= max_digits, number).otherwise(
        let(number, lambda x: _truncate_with_sticky_digit(x, max_digits))
    )
    unrounded = truncated.try_cast(f"decimal(38, {37 - precision + scale})")
    return F.bround(unrounded, scale).try_cast(f"decimal({precision}, {scale})")


def _truncate_with_sticky_digit(number: Column, max_digits: int) -> Column:
    """Truncate a numeric string to ``max_digits`` significant digits, appending 1 if a non-zero digit was dropped.

    The result rounds like ``number``. Spark's cast would round a longer number half up before half-even rounding.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PARTS_PATTERN, group) for group in range(1, 5)
    )
    digits = F.ltrim(F.concat(integer_part, fraction), F.lit("0"))
    adjusted_exponent = (
        F.length(digits)
        - F.length(fraction)
        + F.zeroifnull(exponent.try_cast("double"))
    )
    sticky_suffix = F.when(
        F.length(F.rtrim(digits, F.lit("0"))) > max_digits, "1e"
    ).otherwise("0e")
    clamped_exponent = (
        F.when(digits == "", 0).otherwise(clip(adjusted_exponent, -38, 38)).cast("int")
    )
    return F.concat(
        sign,
        F.lit("0."),
        F.left(digits, F.lit(max_digits)),
        sticky_suffix,
        clamped_exponent.cast("string"),
    )
