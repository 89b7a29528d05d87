"""Operators for sparse time series, where periods without data have no row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions.periods import Span, consecutive_runs
from panelkit.operators.groups import repartition_for_fanout


def fill_gaps(
    facts: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    span: Span,
    observed: str,
) -> DataFrame:
    """Fill missing periods so that every key has a row for every period in the span.

    Facts within the span are kept, including duplicates, with ``observed`` true where the value
    is non-null. Each missing period gets a row with value 0 and nulls in the remaining columns.
    Facts with a null key belong to no series, so that key is zero-filled across the whole span.

    Only one bitmap per key is shuffled; the facts are neither shuffled nor joined to a grid.
    """
    keys_not_null = F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    existing_rows = facts.filter(keys_not_null & span.contains(period_col)).withColumns(
        {observed: F.isnotnull(value_col), value_col: F.zeroifnull(value_col)}
    )
    bitmaps = facts.groupBy(*keys).agg(
        F.when(keys_not_null, span.bitmap(period_col)).alias("_present")
    )
    gap_rows = (
        repartition_for_fanout(bitmaps, keys)
        .withColumn(period_col, F.explode(span.spine()))
        .filter(~span.marked("_present", F.col(period_col)))
        .select(
            *keys, period_col, F.lit(0).alias(value_col), F.lit(False).alias(observed)
        )
    )
    return existing_rows.unionByName(gap_rows, allowMissingColumns=True)


def period_coverage(df: DataFrame, keys: Sequence[str], period_col: str) -> DataFrame:
    """Return each key's row count, first and last period, and exact distinct period count.

    The columns are ``n_rows``, ``first_<period_col>``, ``last_<period_col>`` and
    ``n_<period_col>s``. Periods are packed into 64-bit bitmaps before the shuffle, whereas
    ``count_distinct`` would shuffle every row of a dense series.
    """
    buckets = df.groupBy(*keys, F.shiftright(period_col, 6)).agg(
        F.expr("count(*) AS _rows"),
        F.expr(f"min(`{period_col}`) AS _first"),
        F.expr(f"max(`{period_col}`) AS _last"),
        F.expr(f"bit_count(bit_or(shiftleft(1L, `{period_col}` & 63))) AS _periods"),
    )
    return buckets.groupBy(*keys).agg(
        F.expr("sum(_rows) AS n_rows"),
        F.expr(f"min(_first) AS `first_{period_col}`"),
        F.expr(f"max(_last) AS `last_{period_col}`"),
        F.expr(f"coalesce(sum(_periods), 0) AS `n_{period_col}s`"),
    )


def summarise_presence(
    facts: DataFrame, keys: Sequence[str], period_col: str, span: Span
) -> DataFrame:
    """Return each key's first and last period within the span, and the missing periods between.

    The columns are ``first_<period_col>``, ``last_<period_col>`` and ``holes``.
    """
    first_col = f"first_{period_col}"
    last_col = f"last_{period_col}"
    bounds = (
        facts.filter(span.contains(period_col))
        .groupBy(*keys)
        .agg(
            F.min(period_col).alias(first_col),
            F.max(period_col).alias(last_col),
            span.bitmap(period_col).alias("_present"),
        )
    )
    missing_periods = F.filter(
        F.sequence(first_col, last_col), lambda p: ~span.marked("_present", p)
    )
    return bounds.withColumn("holes", missing_periods).drop("_present")


def find_missing_periods(
    facts: DataFrame,
    expected: DataFrame,
    keys: Sequence[str],
    period_col: str,
    start_col: str,
    span: Span,
) -> DataFrame:
    """Return each expected key's runs of consecutive missing periods, from ``first`` to ``last``.

    ``expected`` has one row per key, with the first period it should appear in as ``start_col``.
    """
    bitmaps = facts.groupBy(*keys).agg(span.bitmap(period_col).alias("_present"))
    missing_periods = F.filter(
        span.spine(), lambda p: (p >= F.col(start_col)) & ~span.marked("_present", p)
    )
    return (
        expected.join(bitmaps, list(keys), "left")
        .select(*keys, missing_periods.alias("_missing"))
        .select(*keys, F.inline(consecutive_runs("_missing")))
    )


def compute_turnover(
    facts: DataFrame, keys: Sequence[str], member_col: str, period_col: str, span: Span
) -> DataFrame:
    """Count present, new, returning and departed members per group and period."""
    members = (
        facts.filter(span.contains(period_col))
        .groupBy(*keys, member_col)
        .agg(
            F.min(period_col).alias("_first"), span.bitmap(period_col).alias("_present")
        )
    )
    states = members.withColumn(period_col, F.explode(span.spine())).withColumns(
        {
            "_now": span.marked("_present", F.col(period_col)),
            "_before": span.marked("_present", F.col(period_col) - 1),
        }
    )
    return states.groupBy(period_col, *keys).agg(
        F.expr("count_if(_now) AS n_present"),
        F.expr(f"count_if(`{period_col}` = _first) AS n_new"),
        F.expr(
            f"count_if(_now AND NOT _before AND `{period_col}` > _first) AS n_returning"
        ),
        F.expr("count_if(_before AND NOT _now) AS n_departed"),
    )


def lagged_totals(
    facts: DataFrame, keys: Sequence[str], period_col: str, value_col: str, n_lags: int
) -> DataFrame:
    """Return totals per key and period, with lagged totals in ``lag_1`` to ``lag_<n_lags>``.

    Missing periods count as 0. A row is emitted if the current period or any lagged period has a
    fact, so the output extends ``n_lags`` periods past the end of each series.
    """
    exploded = facts.withColumn("_lag", F.expr(f"explode(sequence(0, {n_lags}))"))
    output_cols = [value_col, *(f"lag_{lag}" for lag in range(1, n_lags + 1))]
    totals = [
        F.expr(f"sum(IF(_lag = {lag}, `{value_col}`, 0)) AS `{name}`")
        for lag, name in enumerate(output_cols)
    ]
    return exploded.groupBy(
        *keys, F.expr(f"`{period_col}` + _lag AS `{period_col}`")
    ).agg(*totals)


def previous_value(keys: Sequence[str], period_col: str, value_col: str) -> Column:
    """Return the value exactly one period earlier. Requires one row per key and period."""
    return F.first(value_col).over(
        Window.partitionBy(*keys).orderBy(period_col).rangeBetween(-1, -1)
    )


def peak_period(period_col: str, value_col: str) -> Column:
    """Build an aggregate for the earliest period with the maximum non-null value."""
    return F.expr(
        f"max_by(`{period_col}`, IF(isnull(`{value_col}`), NULL, (`{value_col}`, -`{period_col}`)))"
    )


def low_period(period_col: str, value_col: str) -> Column:
    """Build an aggregate for the earliest period with the minimum non-null value."""
    return F.expr(
        f"min_by(`{period_col}`, IF(isnull(`{value_col}`), NULL, (`{value_col}`, `{period_col}`)))"
    )
