"""Point lookups of individual cells, distinguishing the three reasons a row can be missing."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.edition import NATION, SEXES, YEARS, ZONE_PATTERNS
from panelkit.functions.periods import Span
from panelkit.operators.groups import attach, total_by
from panelkit.plans.staging import (
    CELL_KEYS,
    COHORT_KEYS,
    ZONE_KEYS,
    add_year_pushdown_barrier,
)
from panelkit.session import create_local_dataframe
from panelkit.sources.scratch import materialize_to_parquet


def build_national_requests(
    spark: SparkSession, names: Sequence[str], years: Sequence[int]
) -> DataFrame:
    """Build a national-level lookup request for each combination of name, sex and year."""
    cells = product(names, SEXES, years, [NATION], [ZONE_PATTERNS[NATION]])
    return create_local_dataframe(
        spark, cells, "name string, sex string, year int, level string, zone string"
    )


def resolve_lookups(
    requests: DataFrame, staged: DataFrame, zones: DataFrame, years: Span = YEARS
) -> DataFrame:
    """Return ``status``, ``births``, ``share`` and ``leader`` per distinct request with no null keys.

    ``not_covered``
        The zone is not in ``zones``, or the file does not cover it in that year. Values are null.
    ``published``
        The file has a positive count for the cell. Duplicate rows are summed.
    ``absent``
        The name has a positive count elsewhere, so this cell had no births or too few to publish.
    ``unknown_name``
        The name has no positive count anywhere, which often indicates a different spelling.

    ``share`` is the fraction of births in that zone, year and sex; ``leader`` is its top-ranked name.
    Counts that match no request are filtered out before aggregation.
    """
    group_keys = [*ZONE_KEYS, *COHORT_KEYS]
    valid_requests = materialize_to_parquet(
        add_year_pushdown_barrier(requests.select(*CELL_KEYS)).dropna().distinct()
    )
    counts = add_year_pushdown_barrier(staged.filter("births > 0")).dropna(
        subset=CELL_KEYS
    )
    cell_totals = total_by(
        counts.join(valid_requests, CELL_KEYS, "left_semi"), CELL_KEYS, "births"
    )
    known_names = counts.select("name", F.lit(True).alias("known")).distinct()
    matched_counts = counts.join(
        materialize_to_parquet(valid_requests.select(*group_keys).distinct()),
        group_keys,
        "left_semi",
    )
    group_totals = matched_counts.groupBy(*group_keys).agg(
        F.sum("births").alias("total")
    )
    top_names = (
        matched_counts.filter("rank = 1")
        .groupBy(*group_keys)
        .agg(F.min("name").alias("leader"))
    )
    zone_coverage = zones.select("niveau_geographique", "geographie", "premiere_annee")

    enriched = attach(
        valid_requests.join(cell_totals, CELL_KEYS, "left"), known_names, ["name"]
    )
    enriched = attach(enriched, attach(group_totals, top_names, group_keys), group_keys)
    enriched = attach(enriched, zone_coverage.toDF(*ZONE_KEYS, "first_year"), ZONE_KEYS)
    is_covered = f"(year BETWEEN first_year AND {years.last}) IS TRUE"
    return enriched.selectExpr(
        *CELL_KEYS,
        f"CASE WHEN NOT {is_covered} THEN 'not_covered' WHEN births IS NOT NULL THEN 'published'"
        " WHEN known THEN 'absent' ELSE 'unknown_name' END AS status",
        f"IF({is_covered}, coalesce(births, 0), NULL) AS births",
        f"IF({is_covered}, coalesce(births, 0) / total, NULL) AS share",
        f"IF({is_covered}, leader, NULL) AS leader",
    )
