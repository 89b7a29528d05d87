"""Name diversity and concentration metrics that extend the yearly national table.

``counts`` always refers to valid staged rows; duplicate rows are summed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.edition import MAX_ROUNDING_ERROR, NATION, REGION
from panelkit.functions.numbers import inverse_simpson_index
from panelkit.operators.concentration import histogram
from panelkit.operators.contenders import find_top_k_candidates
from panelkit.operators.groups import attach, top_k_per_group, total_by, with_share
from panelkit.operators.hierarchy import aggregate_per_level
from panelkit.operators.ordering import with_running_totals
from panelkit.operators.series import low_period, peak_period, previous_value
from panelkit.plans.marts import compute_diversity_indices
from panelkit.plans.staging import COHORT_KEYS, ZONE_KEYS

METRICS = ("n_names", "top_ten_share", "names_to_half", "effective_names")
ZONE_COHORT = [*ZONE_KEYS, *COHORT_KEYS]


def zone_diversity(counts: DataFrame) -> DataFrame:
    """Compute diversity indices over distinct names for each zone, year and sex."""
    name_totals = total_by(counts, [*ZONE_COHORT, "name"], "births")
    return compute_diversity_indices(
        histogram(name_totals, ZONE_COHORT, "births"), ZONE_COHORT
    )


def top_names(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` names by births per zone, year and sex, breaking ties by name."""
    # Sex is the first key so that adjacent groups have many names in common.
    candidates, totals = find_top_k_candidates(
        counts, ["sex", "year", *ZONE_KEYS], "name", "births", k
    )
    name_totals = total_by(candidates, [*ZONE_COHORT, "name"], "births")
    top_k = top_k_per_group(name_totals, ZONE_COHORT, [F.desc("births"), "name"], k)
    ranked_names = top_k.select(*ZONE_COHORT, "place", "name", "births")
    return with_share(ranked_names, totals, ZONE_COHORT, "births")


def concentration_curve(counts: DataFrame) -> DataFrame:
    """Compute each name's rank and cumulative share of births within its year and sex."""
    name_totals = total_by(counts, [*COHORT_KEYS, "name"], "births")
    measures = {"names": F.lit(1), "mass": F.col("births")}
    return with_running_totals(
        name_totals, COHORT_KEYS, [F.desc("births"), "name"], measures
    ).selectExpr(
        *name_totals.columns,
        "running_names AS place",
        "total_names AS n_names",
        "births / total_mass AS share",
        "running_mass / total_mass AS cumulative_share",
    )


def rank_bounds(counts: DataFrame) -> DataFrame:
    """Compute each name's best and worst possible rank within its year and sex.

    Rounding makes the order of close counts ambiguous. The order of two names is certain only
    when their counts differ by more than their combined rounding errors.
    """
    name_totals = total_by(counts, [*COHORT_KEYS, "name"], "births")
    tolerance = 2 * MAX_ROUNDING_ERROR

    def count_names_at_or_above(offset: int) -> Column:
        count_window = Window.partitionBy(*COHORT_KEYS).orderBy(F.desc("value"))
        return F.sum("repeats").over(
            count_window.rangeBetween(Window.unboundedPreceding, -offset)
        )

    bounds = histogram(name_totals, COHORT_KEYS, "births").select(
        *COHORT_KEYS,
        F.col("value").alias("births"),
        (F.zeroifnull(count_names_at_or_above(tolerance + 1)) + 1).alias("best_place"),
        count_names_at_or_above(-tolerance).alias("worst_place"),
    )
    return attach(name_totals, bounds, [*COHORT_KEYS, "births"])


def _unpivot_metrics(diversity: DataFrame) -> DataFrame:
    metrics = diversity.selectExpr(
        *COHORT_KEYS, *(f"double({name}) AS {name}" for name in METRICS)
    )
    return metrics.unpivot(COHORT_KEYS, list(METRICS), "metric", "current_value")


def metric_extremes(diversity: DataFrame) -> DataFrame:
    """Return the maximum and minimum of each diversity metric and their years, per sex."""
    return (
        _unpivot_metrics(diversity)
        .filter("current_value IS NOT NULL")
        .groupBy("sex", "metric")
        .agg(
            peak_period("year", "current_value").alias("peak_year"),
            F.expr("max(current_value) AS peak_value"),
            low_period("year", "current_value").alias("low_year"),
            F.expr("min(current_value) AS low_value"),
        )
    )


def metric_changes(diversity: DataFrame) -> DataFrame:
    """Compute the change in each diversity metric from the previous calendar year."""
    previous = previous_value(["sex", "metric"], "year", "current_value")
    with_previous = _unpivot_metrics(diversity).withColumn("previous_value", previous)
    return with_previous.withColumn("delta", F.expr("current_value - previous_value"))


def diversity_excluding_region(counts: DataFrame, region: str) -> DataFrame:
    """Compute national diversity both as published and excluding one region's births.

    Excluding a region whose coverage started late makes earlier and later years comparable.
    """
    level, zone = F.col("level"), F.col("zone")
    filtered_counts = counts.filter(
        (level == NATION) | ((level == REGION) & (zone == region))
    )
    level_aggs = aggregate_per_level(
        "sum(births)", "level", {"births": NATION, "in_region": REGION}
    )
    name_totals = (
        filtered_counts.groupBy(*COHORT_KEYS, "name")
        .agg(*level_aggs)
        .filter("births IS NOT NULL")
    )
    adjusted_totals = name_totals.withColumn(
        "rest", F.expr("greatest(births - coalesce(in_region, 0), 0)")
    )
    return adjusted_totals.groupBy(*COHORT_KEYS).agg(
        F.expr("count(*) AS n_names"),
        F.expr("sum(births) AS births"),
        inverse_simpson_index("births").alias("effective_names"),
        F.expr("count_if(rest > 0) AS constant_names"),
        F.expr("sum(rest) AS constant_births"),
        inverse_simpson_index("rest").alias("constant_effective_names"),
    )
