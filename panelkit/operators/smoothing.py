"""One-step-ahead forecasting, trained jointly across many short count series.

A single series has too little history to tune a model, but series of similar magnitude and
sparsity behave alike. For each such class, fitting selects the rule with the lowest absolute
error. The naive forecast, which repeats the last value, is both a candidate and the fallback.
"""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

N_LAGS = 5
LAGS = [f"lag_{lag}" for lag in range(1, N_LAGS + 1)]

# Parameter grid for damped-trend exponential smoothing. Decay sets the weight of older periods in
# the level; damping sets how much of the recent slope is extrapolated. The first pair is naive.
DECAYS = (0.0, 0.25, 0.5, 0.75, 1.0)
DAMPINGS = (0.0, 0.4, 0.8)

# Weight of the score pooled over all classes when selecting a class's rule, in training examples.
POOLED_WEIGHT = 100

CLASS_KEYS = ["magnitude", "n_present"]


def _smoother_sql(decay: float, damping: float) -> str:
    """Build SQL for the smoothed level plus the damped least-squares trend over its mean lag."""
    offsets = range(1, N_LAGS + 1)
    decay_weights = [decay ** (offset - 1) for offset in offsets]
    level_weights = [weight / sum(decay_weights) for weight in decay_weights]
    centred_times = [(N_LAGS + 1) / 2 - offset for offset in offsets]
    slope_weights = [time / sum(t**2 for t in centred_times) for time in centred_times]
    horizon = damping * sum(
        weight * offset for weight, offset in zip(level_weights, offsets)
    )
    terms = (
        f"{a + horizon * b:.6f}D * {lag}"
        for a, b, lag in zip(level_weights, slope_weights, LAGS)
    )
    return f"greatest({' + '.join(terms)}, 0D)"


def _median_sql(n_lags: int) -> str:
    return f"double(sort_array(array({', '.join(LAGS[:n_lags])}))[{n_lags // 2}])"


FORECAST_EXPRS = [
    *(_smoother_sql(*pair) for pair in product(DECAYS, DAMPINGS)),
    _median_sql(3),
    _median_sql(5),
]


def _with_class_keys(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        f"length(bin({' + '.join(LAGS)})) AS magnitude",
        f"{' + '.join(f'int({lag} > 0)' for lag in LAGS)} AS n_present",
    )


def fit(training_df: DataFrame, target_col: str) -> DataFrame:
    """Select a forecast ``rule`` per class from rows with ``lag_1`` to ``lag_5`` and a target.

    All rules are scored in one pass by their error relative to the naive forecast. Class scores
    are shrunk towards the pooled scores, which dominate for small classes. Errors are summed as
    integer hundredths, so the result does not depend on row order. There are at most 64 * 6
    classes: one per combination of ``magnitude`` and ``n_present``.
    """
    errors_sql = ", ".join(
        f"1 + sum(bigint(100 * abs({rule} - `{target_col}`)))"
        for rule in FORECAST_EXPRS
    )
    class_errors = (
        _with_class_keys(training_df)
        .groupBy(*CLASS_KEYS)
        .agg(F.expr("count(*) AS n"), F.expr(f"array({errors_sql}) AS errors"))
    )
    rule_errors = class_errors.select(
        "*", F.posexplode("errors").alias("rule", "error")
    )
    naive_error = F.col("errors")[0]
    rule_window = Window.partitionBy("rule")
    pooled_score = F.sum("error").over(rule_window) / F.sum(naive_error).over(
        rule_window
    )
    score = F.col("n") * (F.col("error") / naive_error) + POOLED_WEIGHT * pooled_score
    best_rule = F.expr("min((score, rule)).rule AS rule")
    return rule_errors.withColumn("score", score).groupBy(*CLASS_KEYS).agg(best_rule)


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add a non-negative ``predicted`` column, using only the lag columns as features."""
    when_clauses = " ".join(
        f"WHEN {index} THEN {rule}" for index, rule in enumerate(FORECAST_EXPRS)
    )
    return (
        _with_class_keys(df)
        .join(F.broadcast(model), CLASS_KEYS, "left")
        .select(
            *df.columns,
            F.expr(f"CASE coalesce(rule, 0) {when_clauses} END AS predicted"),
        )
    )
