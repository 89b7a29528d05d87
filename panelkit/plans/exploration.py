"""Exploratory profiling of a raw dataset before downstream processing."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from panelkit.edition import CATCH_ALL_PREFIX, NATION, ROUNDING_STEP
from panelkit.functions.numbers import violates_rounding
from panelkit.functions.periods import decade
from panelkit.operators.checks import find_duplicate_candidates, find_duplicate_keys
from panelkit.operators.concentration import histogram, percentiles
from panelkit.operators.groups import union_all
from panelkit.operators.profile import distinct_sketch
from panelkit.plans.staging import STAGED_COLUMNS, ZONE_KEYS
from panelkit.session import run_concurrently
from panelkit.sources.scratch import checkpoint_summary
from panelkit.sources.tables import CELL_COLUMNS

IS_NATIONAL = f"niveau_geographique = '{NATION}'"


class Overview(NamedTuple):
    """A raw dataset's column names and types, sample rows, and :func:`findings`."""

    columns: list[tuple[str, str]]
    sample: list[Row]
    findings: DataFrame


def explore(raw: DataFrame, spot_year: int = 2020, n_sample: int = 10) -> Overview:
    """Profile a raw dataset without modifying it."""
    return Overview(raw.dtypes, raw.take(n_sample), findings(raw, spot_year))


def findings(raw: DataFrame, spot_year: int) -> DataFrame:
    """Return volume statistics and data quality issues as ``(finding, item, amount)`` rows.

    Includes the national total for ``spot_year`` as a spot check against an external source.
    """
    catch_all = F.when(F.col("prenom").startswith(CATCH_ALL_PREFIX), F.col("prenom"))
    volumes = raw.groupBy(
        "niveau_geographique", "periode", catch_all.alias("catch_all")
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("sum(valeur) AS births"),
        F.count_if(violates_rounding("valeur", ROUNDING_STEP)).alias("n_unrounded"),
    )
    with_year = raw.selectExpr(*CELL_COLUMNS, "try_cast(periode AS INT) AS year")
    series_keys = [name for name in CELL_COLUMNS if name != "periode"]
    summary, duplicate_candidates = run_concurrently(
        raw.sparkSession,
        [
            lambda: checkpoint_summary(volumes),
            lambda: find_duplicate_candidates(with_year, series_keys, "year"),
        ],
    )
    by_level = summary.groupBy("niveau_geographique").agg(
        F.expr("sum(n_rows) AS n_rows")
    )
    by_catch_all = (
        summary.filter("catch_all IS NOT NULL")
        .groupBy("catch_all")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("sum(births) AS births"))
    )
    invalid_years = (
        summary.filter(f"{STAGED_COLUMNS['year']} IS NULL")
        .groupBy("periode")
        .sum("n_rows")
    )
    overall = summary.selectExpr(
        "coalesce(sum(n_unrounded), 0) AS off_grid_rows",
        "count(DISTINCT periode) AS distinct_periods",
        f"sum(IF({IS_NATIONAL} AND periode = '{spot_year}', births, NULL))"
        f" AS national_births_{spot_year}",
    )
    finding_dfs = [
        by_level.selectExpr("'rows_by_level'", "*"),
        by_catch_all.selectExpr(
            "stack(2, 'bucket_rows', catch_all, n_rows, 'bucket_births', catch_all, births)"
        ),
        invalid_years.selectExpr("'unreadable_year'", "*"),
        overall.unpivot([], None, "finding", "amount").selectExpr(
            "finding", "NULL", "amount"
        ),
        find_duplicate_keys(duplicate_candidates, CELL_COLUMNS).selectExpr(
            "'repeated_keys'", "NULL", "count(*)"
        ),
    ]
    return union_all(df.toDF("finding", "item", "amount") for df in finding_dfs)


def name_history(raw: DataFrame, name: str) -> DataFrame:
    """Return the raw national rows that exactly match ``name``, sorted by year and sex."""
    rows = raw.filter(IS_NATIONAL).filter(F.col("prenom") == name)
    return _sort_by_year_and_sex(rows.select("periode", "sexe", "valeur"))


def year_leaders(raw: DataFrame, years: Sequence[str]) -> DataFrame:
    """Return the national rows with published rank 1 in ``years``, sorted by year and sex."""
    rows = raw.filter(f"{IS_NATIONAL} AND rang = 1").filter(
        F.col("periode").isin(*years)
    )
    return _sort_by_year_and_sex(rows.select("periode", "sexe", "prenom", "valeur"))


def _sort_by_year_and_sex(df: DataFrame) -> DataFrame:
    # Break ties by input partition ID so that heavily duplicated rows do not skew one sort task.
    return df.orderBy(
        *map(F.asc_nulls_last, ["periode", "sexe"]), F.spark_partition_id()
    )


def name_sketches(counts: DataFrame) -> DataFrame:
    """Compute ``n_rows`` and a mergeable HyperLogLog ``sketch`` of names per zone and decade."""
    return counts.groupBy(*ZONE_KEYS, decade("year")).agg(
        F.expr("count(*) AS n_rows"), distinct_sketch(F.col("name")).alias("sketch")
    )


def distinct_names_by_decade(sketches: DataFrame) -> DataFrame:
    """Estimate each zone's per-decade and cumulative distinct names from :func:`name_sketches`."""
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy(*ZONE_KEYS).orderBy("decade")
    )
    estimates = {
        "approx_names": F.hll_sketch_estimate("sketch"),
        "approx_names_to_date": F.hll_sketch_estimate(cumulative_sketch),
    }
    return sketches.withColumns(estimates).drop("sketch")


def cell_size_quantiles(counts: DataFrame) -> DataFrame:
    """Compute birth count quantiles and count rows at the publication minimum, per level and decade.

    Counts have such low cardinality that a histogram is smaller and faster to build than a
    quantile sketch. The resulting quantiles are exact.
    """
    keys = ["level", "decade"]
    group_window = Window.partitionBy(*keys)
    bins = histogram(
        counts.select("level", decade("year"), "births"), keys, "births"
    ).withColumns(
        {
            "running_repeats": F.sum("repeats").over(group_window.orderBy("value")),
            "total_repeats": F.sum("repeats").over(group_window),
        }
    )
    return bins.groupBy(*keys).agg(
        F.expr("sum(repeats) AS n_rows"),
        F.expr(f"sum(IF(value = {ROUNDING_STEP}, repeats, 0)) AS n_at_minimum"),
        *percentiles({"p50": 50, "p90": 90, "p99": 99}),
    )
