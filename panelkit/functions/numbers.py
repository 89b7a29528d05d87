"""Arithmetic expressions on counts. Division by zero returns null instead of raising an error."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def relative_gap(total_col: str, subtotal_col: str) -> Column:
    """Return the signed relative difference ``(total - subtotal) / total``."""
    return F.expr(f"try_divide(`{total_col}` - `{subtotal_col}`, `{total_col}`)")


def gap_out_of_bounds(total_col: str, subtotal_col: str, max_gap: Decimal) -> Column:
    """Check whether the subtotal exceeds the total or the relative gap exceeds ``max_gap``.

    The comparison uses exact decimal arithmetic.
    """
    return F.expr(
        f"`{subtotal_col}` > `{total_col}` OR `{total_col}` - `{subtotal_col}` > {max_gap}BD * `{total_col}`"
    )


def violates_rounding(count_col: str, step: int) -> Column:
    """Flag counts that are not a positive multiple of ``step``. Null input returns null."""
    return F.expr(f"`{count_col}` % {step} != 0 OR `{count_col}` < {step}")


def floor_power_of_ten(count_col: str) -> Column:
    """Round a positive integer down to a power of ten without floating-point error."""
    return F.expr(
        f"CAST(rpad('1', length(CAST(`{count_col}` AS STRING)), '0') AS BIGINT)"
    )


def inverse_simpson_index(count_col: str, frequency_col: str | None = None) -> Column:
    """Aggregate counts into their inverse Simpson index: one over the sum of squared shares.

    If given, ``frequency_col`` holds the number of occurrences of each row's count. The sums are
    exact, so the result is independent of row order. Returns null when the counts sum to zero.
    """
    weighted_count = (
        f"`{count_col}` * `{frequency_col}`" if frequency_col else f"`{count_col}`"
    )
    total = f"CAST(nullif(sum({weighted_count}), 0) AS DOUBLE)"
    sum_of_squares = (
        f"CAST(sum(CAST({weighted_count} AS DECIMAL(19, 0)) * `{count_col}`) AS DOUBLE)"
    )
    return F.expr(f"try_divide({total} * {total}, {sum_of_squares})")
