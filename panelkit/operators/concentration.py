"""Per-group concentration indices, computed from a histogram of counts.

Equal counts are interchangeable in every index, so individual rows never need ranking. The
histogram is aggregated before the shuffle and stays small: positive counts that sum to ``T`` have
at most ``sqrt(2 T)`` distinct values, regardless of the number of rows.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.numbers import inverse_simpson_index


def histogram(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Compute the frequency (``repeats``) of each ``value`` per group. Supports streaming input."""
    return df.groupBy(*keys, F.expr(f"`{count_col}` AS value")).agg(
        F.expr("count(*) AS repeats")
    )


def compute_concentration(
    histogram_df: DataFrame,
    keys: Sequence[str],
    k: int = 10,
    target_share: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Compute concentration indices for each group in a :func:`histogram`.

    ``n_rows`` and ``total`` are the group's row count and sum. With rows in descending order,
    ``top_share`` is the share of the top ``k`` rows and ``n_to_cover`` is the number of rows needed
    to reach ``target_share``. ``effective_number`` is the inverse Simpson index (one over the sum
    of squared shares). These three are null when the total is 0.

    ``n_to_cover`` uses integer arithmetic because a cumulative sum of floating-point shares could
    fall just short of an exact threshold such as one half.
    """
    preceding_window = Window.partitionBy(*keys).orderBy(F.desc("value"))
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_df = histogram_df.withColumn(
        "mass", F.expr("value * repeats")
    ).withColumns(
        {
            "rows_before": F.zeroifnull(F.sum("repeats").over(preceding_window)),
            "mass_before": F.zeroifnull(F.sum("mass").over(preceding_window)),
            "whole": F.sum("mass").over(Window.partitionBy(*keys)),
        }
    )
    # Multiply by the sign of the total so the comparison also holds for negative totals.
    sign = "CAST(signum(whole) AS BIGINT)"
    shortfall_df = cumulative_df.selectExpr(
        "*",
        f"{sign} * ({target_share.numerator} * whole - {target_share.denominator} * mass_before) AS shortfall",
        f"{sign} * {target_share.denominator} * value AS step",
    )
    return shortfall_df.groupBy(*keys).agg(
        F.expr("sum(repeats) AS n_rows"),
        F.expr("sum(mass) AS total"),
        F.expr(
            f"try_divide(sum(value * greatest(0, least(repeats, {k} - rows_before))), sum(mass))"
            " AS top_share"
        ),
        F.expr(
            "min(CASE WHEN shortfall > 0 AND shortfall <= step * repeats"
            " THEN rows_before + (shortfall + step - 1) DIV step END) AS n_to_cover"
        ),
        inverse_simpson_index("value", "repeats").alias("effective_number"),
    )


def percentiles(percents: Mapping[str, int]) -> list[Column]:
    """Build percentile aggregates for a histogram with ``running_repeats`` and ``total_repeats``.

    Each returns the smallest value with at least the given percentage of rows at or below it.
    ``running_repeats`` must be cumulative in value order.
    """
    return [
        F.expr(
            f"min(IF(100 * running_repeats >= {p} * total_repeats, value, NULL)) AS `{name}`"
        )
        for name, p in percents.items()
    ]
