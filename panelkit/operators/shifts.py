"""Level shift and spike detection for short, noisy time series with slow drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ratio of the standard deviation to the median absolute difference of two Gaussian samples.
NOISE_PER_MEDIAN_JUMP = 1.048


def detect_level_shifts(
    series: DataFrame,
    keys: Sequence[str],
    period_col: str,
    value_col: str,
    events: str,
    window_size: int = 5,
    min_score: float = 5.0,
    min_change: float = 0.02,
) -> DataFrame:
    """Return the periods where a positive series has a ``step`` or ``spike``, given in ``shape``.

    A step is a jump confirmed by the medians of the ``window_size`` periods before and after it,
    which rules out drift and isolated outliers. A spike is far above or far below both medians.
    ``expected`` and ``observed`` are the old and new levels. ``score`` is the size of the change
    on a log scale, divided by the series' local noise. The noise estimate is floored at the
    Poisson noise implied by the ``events`` counts underlying the values. A change must reach both
    ``min_score`` and a relative size of about ``min_change``.

    ``series`` has one row per key and period, so the number of periods bounds each window.
    """
    series_window = Window.partitionBy(*keys).orderBy(period_col)

    def rolling_median(column: str | Column, start: int, end: int) -> Column:
        values = F.sort_array(
            F.collect_list(column).over(series_window.rowsBetween(start, end))
        )
        size = F.size(values)
        middle_sum = F.get(values, F.shiftright(size, 1)) + F.get(
            values, F.shiftright(size - 1, 1)
        )
        return F.when(size > window_size // 2, middle_sum / 2)

    log_series = series.filter(f"`{value_col}` > 0").select(
        *keys, period_col, events, F.log(value_col).alias("x")
    )
    differenced = log_series.withColumn(
        "jump", F.col("x") - F.lag("x").over(series_window)
    )
    rolling_stats = differenced.withColumns(
        {
            "before": rolling_median("x", -window_size, -1),
            "onward": rolling_median("x", 0, window_size - 1),
            "after": rolling_median("x", 1, window_size),
            "typical_events": rolling_median(events, -window_size, window_size),
            "typical_jump": rolling_median(
                F.abs("jump"), -4 * window_size, 4 * window_size
            ),
        }
    )
    noise_sql = (
        f"greatest({NOISE_PER_MEDIAN_JUMP} * typical_jump, pow(typical_events, -0.5),"
        f" {min_change / min_score})"
    )
    scored = rolling_stats.selectExpr(
        "*",
        "signum(onward - before) * jump AS rise",
        f"IF(2 * rise > abs(onward - before), abs(onward - before) / {noise_sql}, 0) AS step",
        f"IF((x - before) * (x - after) > 0, least(abs(x - before), abs(x - after)) / {noise_sql}, 0)"
        " AS spike",
    )
    # A step also shifts the medians of nearby periods, so assign it to the largest jump.
    centred_window = series_window.rowsBetween(-(window_size // 2), window_size // 2)
    candidate_jump = F.expr(f"IF(step >= {min_score}, rise, NULL)")
    flagged = scored.withColumn(
        "is_step", candidate_jump == F.max(candidate_jump).over(centred_window)
    )
    return flagged.filter(f"is_step OR spike >= {min_score}").select(
        *keys,
        period_col,
        F.expr("IF(is_step, 'step', 'spike') AS shape"),
        F.expr("exp(before) AS expected"),
        F.expr("exp(IF(is_step, onward, x)) AS observed"),
        F.expr("IF(is_step, step, spike) AS score"),
    )
