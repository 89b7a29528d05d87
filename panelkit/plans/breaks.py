"""Detect structural breaks: years in which a zone's series is not comparable with earlier years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.edition import DEPARTMENT, NATION, REGION, YEARS, ZONE_PATTERNS
from panelkit.functions.periods import Span
from panelkit.operators.checks import code_matches_level
from panelkit.operators.groups import total_by, union_all
from panelkit.operators.series import previous_value
from panelkit.operators.shifts import detect_level_shifts
from panelkit.plans.registry import aggregate_official_births, impute_registry_nulls
from panelkit.plans.staging import ZONE_KEYS, filter_by_level
from panelkit.sources.scratch import eager_checkpoint


def series_breaks(
    counts: DataFrame, registry: DataFrame, years: Span = YEARS
) -> DataFrame:
    """Detect breaks in each zone's valid counts against the registry, classified by ``kind``.

    ``coverage_starts``, ``coverage_stops``
        The zone has rows after a year without any, or vice versa. Values are birth counts.
    ``departments_change``
        Departments enter or leave the national registry. Values are department counts.
    ``completeness_step``, ``completeness_spike``
        The share of the zone's registered births in the file shifts, permanently or for one year.
    ``weight_step``, ``weight_spike``
        The zone's share of national registered births shifts, e.g. after a boundary change.
        The registry has no regions, so regional weights use the births in the file.

    ``expected`` and ``observed`` are the values before and at the break. ``score`` is the size of
    a step or spike relative to the series' noise; it is null for the other, deterministic kinds.
    Spikes of both kinds in one year suggest an error in the registry rather than in the file.
    Malformed zone codes are excluded as typos and left to the data quality checks. Registry nulls
    are imputed first, and spikes affecting only one sex are attributed to bad rows and dropped.
    """
    totals = eager_checkpoint(total_by(counts, [*ZONE_KEYS, "year", "sex"], "births"))
    births_by_sex = totals.filter(code_matches_level("level", "zone", ZONE_PATTERNS))
    published_births = total_by(births_by_sex, [*ZONE_KEYS, "year"], "births")
    official = eager_checkpoint(
        aggregate_official_births(
            impute_registry_nulls(registry, years), ["zone", "year"], years
        )
    )
    departments = official.filter(
        "zone IS NOT NULL AND official_births > 0"
    ).selectExpr(f"'{DEPARTMENT}' AS level", "*")
    national_totals = official.groupBy("year").agg(
        F.expr("sum(official_births) AS all_births")
    )
    shifts = _detect_shifts(
        published_births.join(departments, [*ZONE_KEYS, "year"], "full").join(
            national_totals, "year"
        )
    )
    break_dfs = [
        _detect_coverage_changes(published_births, years),
        _detect_registry_changes(published_births, departments),
        _drop_single_sex_spikes(shifts, births_by_sex),
    ]
    return union_all(
        df.selectExpr(
            *ZONE_KEYS,
            "year",
            "kind",
            *(
                f"double({name}) AS {name}"
                for name in ("expected", "observed", "score")
            ),
        )
        for df in break_dfs
    )


def _detect_coverage_changes(published_births: DataFrame, years: Span) -> DataFrame:
    next_year_window = Window.partitionBy(*ZONE_KEYS).orderBy("year").rangeBetween(1, 1)
    with_adjacent_years = published_births.withColumns(
        {
            "last": previous_value(ZONE_KEYS, "year", "births"),
            "next": F.first("births").over(next_year_window),
        }
    )
    candidates = with_adjacent_years.selectExpr(
        *ZONE_KEYS,
        f"""
        stack(2,
            year, 'coverage_starts', 0L, births, last IS NULL AND year > {years.first},
            year + 1, 'coverage_stops', births, 0L, next IS NULL AND year < {years.last}
        ) AS (year, kind, expected, observed, happened)
        """,
        "NULL AS score",
    )
    return candidates.filter("happened")


def _detect_registry_changes(
    published_births: DataFrame, departments: DataFrame
) -> DataFrame:
    department_fingerprints = departments.groupBy("year").agg(
        F.expr("count(*) AS observed"), F.expr("bit_xor(xxhash64(zone)) AS roster")
    )
    yearly = (
        filter_by_level(published_births, NATION)
        .join(department_fingerprints, "year")
        .withColumns(
            {
                "expected": previous_value(ZONE_KEYS, "year", "observed"),
                "last_roster": previous_value(ZONE_KEYS, "year", "roster"),
            }
        )
    )
    changed = yearly.filter("roster != last_roster")
    return changed.selectExpr("*", "'departments_change' AS kind", "NULL AS score")


def _detect_shifts(zone_years: DataFrame) -> DataFrame:
    signals = zone_years.selectExpr(
        *ZONE_KEYS,
        "year",
        f"""
        stack(2,
            'completeness', births, IF(level = '{NATION}', all_births, official_births),
            'weight', IF(level = '{REGION}', births, official_births), all_births
        ) AS (signal, part, whole)
        """,
    )
    ratios = signals.withColumn("ratio", F.try_divide("part", "whole"))
    shifts = detect_level_shifts(
        ratios, [*ZONE_KEYS, "signal"], "year", "ratio", events="part"
    )
    return shifts.withColumn("kind", F.expr("signal || '_' || shape"))


def _drop_single_sex_spikes(shifts: DataFrame, births_by_sex: DataFrame) -> DataFrame:
    """Drop spikes that change the sex ratio more than they change the total.

    A real break preserves the ratio. A missing or duplicate row shifts it by twice the spike size.
    """
    sex_ratio_sql = (
        "try_divide(sum(IF(sex = 'M', births, NULL)), sum(IF(sex = 'F', births, NULL)))"
    )
    log_ratios = births_by_sex.groupBy(*ZONE_KEYS, "year").agg(
        F.expr(f"ln({sex_ratio_sql}) AS balance")
    )
    rolling_window = Window.partitionBy(*ZONE_KEYS).orderBy("year").rowsBetween(-5, 5)
    rolling_median = F.percentile_approx("balance", 0.5).over(rolling_window)
    deviations = log_ratios.withColumn("tilt", F.abs(F.col("balance") - rolling_median))
    is_single_sex_spike = "shape = 'spike' AND tilt > abs(ln(observed / expected))"
    return shifts.join(deviations, [*ZONE_KEYS, "year"], "left").filter(
        f"({is_single_sex_spike}) IS NOT TRUE"
    )
