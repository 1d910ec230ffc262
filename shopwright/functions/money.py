"""Exact decimal arithmetic for amounts, means and percentages."""

from __future__ import annotations

from decimal import Decimal

TOTAL_TYPE = "decimal(38,2)"


def total(amount: str) -> str:
    """Cast an amount to ``TOTAL_TYPE``, treating null as zero."""
    return f"CAST(coalesce({amount}, 0) AS {TOTAL_TYPE})"


def ratio(numerator: str, denominator: str, precision: int = 38, scale: int = 2) -> str:
    """Divide and round once, half away from zero. Return null if the denominator is zero.

    Spark's division already rounds to six decimal places, and double rounding can be off by a cent.
    To avoid this, the exact quotient is first truncated to one digit beyond the target scale.
    """
    dividend = f"CAST({numerator} AS {TOTAL_TYPE})"
    divisor = f"nullif(CAST({denominator} AS {TOTAL_TYPE}), 0)"
    quantum = f"{Decimal(1).scaleb(-scale - 1):f}"
    truncated = f"({dividend} - {dividend} % ({divisor} * {quantum})) / {divisor}"
    return f"CAST({truncated} AS decimal({precision},{scale}))"


def percent(part: str, whole: str, precision: int = 5) -> str:
    """Return ``part`` as a percentage of ``whole``, rounded to two decimal places."""
    return ratio(f"CAST({part} AS {TOTAL_TYPE}) * 100", whole, precision)


def mean(column: str, precision: int, scale: int = 2) -> str:
    """Build an aggregate expression for the mean of the non-null values, rounded once."""
    return ratio(f"sum({column})", f"count({column})", precision, scale)
