"""Estimation of regional counts suppressed by the publisher."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.edition import NATION, REGION, YEARS
from panelkit.functions.periods import Span
from panelkit.operators.groups import total_by
from panelkit.operators.raking import fit_column_factors
from panelkit.operators.vectors import sparse_vectors
from panelkit.plans.geography import department_regions
from panelkit.plans.registry import aggregate_official_births_by_sex
from panelkit.plans.staging import COHORT_KEYS
from panelkit.session import create_local_dataframe
from panelkit.sources.scratch import eager_checkpoint


def balance_regions(
    counts: DataFrame, registry: DataFrame, zones: DataFrame, years: Span = YEARS
) -> DataFrame:
    """Allocate each name's national births to regions so that the two levels reconcile.

    For each year and sex, start from the published regional counts, using 1 for suppressed cells.
    Rake them until each name sums to its national births and the regional totals are proportional
    to registered births.
    """
    spark = counts.sparkSession
    cohorts, regions, weights = _regional_weights(registry, zones, years)
    indexed_cohorts = [(*cohort, index) for index, cohort in enumerate(cohorts)]
    matrix_lookup = create_local_dataframe(
        spark, indexed_cohorts, "year int, sex string, matrix int"
    )
    region_array = F.lit(regions).cast("array<string>")
    level, zone = F.col("level"), F.col("zone")
    filtered_counts = counts.where(
        (level == NATION) | ((level == REGION) & zone.isin(regions))
    )
    # Store the national count in the same vector, at sentinel position -1.
    position = F.when(level == NATION, -1).otherwise(
        F.array_position(region_array, zone) - 1
    )
    vectors = sparse_vectors(
        filtered_counts, [*COHORT_KEYS, "name"], position, "births"
    )
    name_vectors = vectors.join(F.broadcast(matrix_lookup), COHORT_KEYS).withColumns(
        {
            "row_total": F.expr("map_from_entries(entries)[-1]"),
            "entries": F.expr("filter(entries, entry -> entry.position >= 0)"),
        }
    )
    matrix_rows = eager_checkpoint(
        name_vectors.where("row_total IS NOT NULL").sortWithinPartitions("matrix")
    )

    factors = (
        enumerate(fit_column_factors(matrix_rows, weights).tolist()) if cohorts else []
    )
    factors_df = F.broadcast(
        create_local_dataframe(spark, factors, "matrix int, factors array<double>")
    )
    scaled = matrix_rows.join(factors_df, "matrix").selectExpr(
        "*",
        "map_from_entries(entries) AS published",
        "aggregate(entries, aggregate(factors, 0D, (sum, factor) -> sum + factor),"
        " (sum, entry) -> sum + (entry.value - 1) * factors[entry.position]) AS scale",
    )
    cells = scaled.select("*", F.posexplode("factors").alias("position", "factor"))
    return cells.where("factor > 0").select(
        *COHORT_KEYS,
        "name",
        F.get(region_array, F.col("position")).alias("region"),
        F.expr("coalesce(published[position], 0) AS published_births"),
        F.expr(
            "coalesce(published[position], 1) * factor * row_total / scale AS estimate"
        ),
    )


def _regional_weights(
    registry: DataFrame, zones: DataFrame, years: Span
) -> tuple[list[tuple[int, str]], list[str], np.ndarray]:
    """Return the (year, sex) cohorts, regions and cohort-by-region matrix of registered births.

    Only positive totals are included; all other cells are 0.
    """
    region_lookup = department_regions(zones)
    by_zone = aggregate_official_births_by_sex(registry, ["zone", "year"], years).join(
        region_lookup, "zone"
    )
    by_region = total_by(by_zone, [*COHORT_KEYS, "region"], "official_births")
    births_pdf = by_region.where("official_births > 0").toArrow().to_pandas()
    pivoted = births_pdf.pivot(
        index=COHORT_KEYS, columns="region", values="official_births"
    )
    return (
        pivoted.index.tolist(),
        pivoted.columns.tolist(),
        pivoted.to_numpy(float, na_value=0.0),
    )
