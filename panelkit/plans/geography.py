"""Zone coverage, zone comparisons and reconciliation across geographic levels.

``counts`` always refers to valid staged rows; duplicate rows are summed. ``zones`` is the
publisher's zone reference table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.edition import (
    DEPARTMENT,
    LEVELS,
    MAX_ROUNDING_ERROR,
    NATION,
    REGION,
    YEARS,
)
from panelkit.functions.numbers import floor_power_of_ten, relative_gap
from panelkit.functions.periods import Span, decade
from panelkit.operators.checks import count_by
from panelkit.operators.gram import cosine_matrix
from panelkit.operators.groups import attach, total_by
from panelkit.operators.hierarchy import aggregate_per_level
from panelkit.operators.series import find_missing_periods
from panelkit.plans.marts import compare_national_to_regional
from panelkit.plans.staging import (
    COHORT_KEYS,
    SERIES_KEYS,
    ZONE_KEYS,
    filter_by_level,
    filter_zoned_rows,
)
from panelkit.sources.scratch import materialize_to_parquet


def _select_zone_columns(zones: DataFrame, *columns: str) -> DataFrame:
    return zones.selectExpr(
        "niveau_geographique AS level", "geographie AS zone", *columns
    )


def department_regions(zones: DataFrame) -> DataFrame:
    """Return ``(level, zone, region)`` for each department in ``zones`` with a parent region."""
    return filter_by_level(
        _select_zone_columns(zones, "parent_code AS region"), DEPARTMENT
    ).filter("region IS NOT NULL")


def level_totals(staged: DataFrame) -> DataFrame:
    """Return birth totals and row counts per year and sex, pivoted by geographic level."""
    levels_by_prefix = {
        "national": NATION,
        "regional": REGION,
        "departmental": DEPARTMENT,
    }
    return staged.groupBy(*COHORT_KEYS).agg(
        *aggregate_per_level(
            "sum(births)",
            "level",
            {f"{prefix}_births": level for prefix, level in levels_by_prefix.items()},
        ),
        *aggregate_per_level(
            "count(*)",
            "level",
            {f"{prefix}_rows": level for prefix, level in levels_by_prefix.items()},
        ),
    )


def zone_summary(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize each zone in ``staged``: label, row count, births, distinct names and years."""
    yearly_totals = staged.groupBy(*ZONE_KEYS, "year").agg(
        F.expr("count(*) AS n_rows"), F.expr("sum(births) AS births")
    )
    zone_stats = yearly_totals.groupBy(*ZONE_KEYS).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(births) AS births"),
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
        F.expr("count(year) AS n_years"),
    )
    name_counts = staged.groupBy(*ZONE_KEYS).agg(
        F.expr("count(DISTINCT name) AS n_names")
    )
    labelled = attach(zone_stats, name_counts, ZONE_KEYS).join(
        _select_zone_columns(zones, "libelle AS label"), ZONE_KEYS, "left"
    )
    return labelled.select(
        *ZONE_KEYS,
        "label",
        "n_rows",
        "births",
        "n_names",
        "first_year",
        "last_year",
        "n_years",
    )


def find_ambiguous_codes(staged: DataFrame) -> DataFrame:
    """Find codes used at multiple levels, the reason zones need a composite (level, code) key."""
    zone_counts = count_by(filter_zoned_rows(staged, *LEVELS), ZONE_KEYS)
    codes = zone_counts.groupBy("zone").agg(
        F.expr("count(*) AS n_levels"),
        F.expr("array_join(sort_array(collect_list(level)), ',') AS levels"),
        F.expr("sum(n_rows) AS n_rows"),
    )
    return codes.filter("n_levels > 1")


def find_missing_zone_years(
    staged: DataFrame, zones: DataFrame, years: Span = YEARS
) -> DataFrame:
    """Find year ranges in which a zone in ``zones`` is expected to have rows but has none."""
    expected = _select_zone_columns(zones, "premiere_annee")
    return find_missing_periods(
        staged, expected, ZONE_KEYS, "year", "premiere_annee", years
    ).selectExpr(
        *ZONE_KEYS,
        "first AS from_year",
        "last AS to_year",
        "last - first + 1 AS n_years",
    )


def find_rank_inversions(counts: DataFrame) -> DataFrame:
    """Count, per zone, the rows ranked below a row of the same year and sex with fewer births.

    To avoid pairwise comparisons, each birth count is compared with the best rank of any smaller
    count. Only the few counts with a worse rank are joined back to the input.
    """
    partition_keys = [*ZONE_KEYS, *COHORT_KEYS]
    join_keys = [*partition_keys, "births"]
    births_window = Window.partitionBy(*partition_keys).orderBy("births")
    rank_thresholds = (
        counts.groupBy(*join_keys)
        .agg(F.expr("min(rank) AS best"), F.expr("max(rank) AS worst"))
        .withColumn(
            "bar",
            F.min("best").over(
                births_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    candidates = materialize_to_parquet(
        rank_thresholds.filter("worst > bar").select(*join_keys, "bar")
    )
    return (
        counts.join(candidates, join_keys, "left")
        .groupBy(*ZONE_KEYS)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(rank IS NULL) AS n_unranked"),
            F.expr("count_if(rank > bar) AS n_contradicted"),
        )
    )


def gap_by_decade(counts: DataFrame) -> DataFrame:
    """Compute the mean and maximum regional gap across each decade's (year, sex) groups."""
    gaps = compare_national_to_regional(counts, COHORT_KEYS).filter(
        "gap_share IS NOT NULL"
    )
    return gaps.groupBy(decade("year")).agg(
        F.expr("count(*) AS n_groups"),
        F.expr("avg(gap_share) AS mean_gap"),
        F.expr("max(gap_share) AS max_gap"),
        F.expr("min((-gap_share, year, sex)).year AS max_year"),
        F.expr("min((-gap_share, year, sex)).sex AS max_sex"),
    )


def gap_by_name_size(counts: DataFrame) -> DataFrame:
    """Compute the regional gap per year, sex and order of magnitude of a name's national births."""
    name_totals = compare_national_to_regional(counts, [*COHORT_KEYS, "name"]).filter(
        "national_births IS NOT NULL"
    )
    size_buckets = name_totals.groupBy(
        *COHORT_KEYS, floor_power_of_ten("national_births").alias("size_class")
    ).agg(
        F.expr("count(*) AS n_names"),
        F.expr("count_if(regional_births IS NULL) AS n_in_no_region"),
        F.expr("sum(national_births) AS national_births"),
        F.expr("coalesce(sum(regional_births), 0) AS regional_births"),
    )
    return size_buckets.withColumn(
        "gap_share", relative_gap("national_births", "regional_births")
    )


def find_unexplained_gaps(
    counts: DataFrame, zones: DataFrame, years: Span = YEARS
) -> DataFrame:
    """Find names whose yearly regional total cannot be reconciled with their national count.

    Each published count may be off by the rounding error, and each covered region without a row
    may have that many suppressed births. ``excess`` is the part of the gap beyond this tolerance:
    positive when the regional total is too low, negative when it is too high.
    """
    covered_year = F.explode(
        F.filter(years.spine(), lambda year: year >= F.col("premiere_annee"))
    )
    region_years = filter_by_level(
        _select_zone_columns(zones, "premiere_annee"), REGION
    ).select(covered_year.alias("year"))
    name_totals = counts.groupBy(*COHORT_KEYS, "name").agg(
        F.expr(f"sum(IF(level = '{NATION}', births, 0)) AS national_births"),
        F.expr(f"sum(IF(level = '{REGION}', births, 0)) AS regional_births"),
        F.expr(f"count_if(level = '{REGION}') AS regional_rows"),
    )
    # Safe to broadcast: one row per year of the edition.
    with_excess = name_totals.join(
        F.broadcast(count_by(region_years, ["year"])), "year", "left"
    ).selectExpr(
        *name_totals.columns,
        "national_births - regional_births AS gap",
        f"{MAX_ROUNDING_ERROR} * (1 + greatest(n_rows, regional_rows)) AS most",
        f"-{MAX_ROUNDING_ERROR} * (1 + regional_rows) AS fewest",
        "gap - least(most, greatest(fewest, gap)) AS excess",
    )
    return with_excess.select(*name_totals.columns, "excess").filter("excess != 0")


def compute_department_region_gap(counts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compare each region's births with the total of its departments, per year."""
    totals = total_by(
        filter_zoned_rows(counts, REGION, DEPARTMENT), [*ZONE_KEYS, "year"], "births"
    )
    with_region = totals.join(department_regions(zones), ZONE_KEYS, "left").withColumn(
        "region", F.expr(f"IF(level = '{REGION}', zone, region)")
    )
    levels_by_column = {"regional_births": REGION, "departmental_births": DEPARTMENT}
    region_totals = (
        with_region.filter("region IS NOT NULL")
        .groupBy("region", "year")
        .agg(
            *aggregate_per_level("sum(births)", "level", levels_by_column),
            *aggregate_per_level("count(*)", "level", {"n_departments": DEPARTMENT}),
        )
    )
    return region_totals.withColumn("gap_share", relative_gap(*levels_by_column))


def compute_zone_weights(counts: DataFrame) -> DataFrame:
    """Compute each region's and department's share of national births, per year."""
    zone_totals = total_by(
        filter_zoned_rows(counts, REGION, DEPARTMENT), [*ZONE_KEYS, "year"], "births"
    )
    national_totals = (
        filter_by_level(counts, NATION)
        .groupBy("year")
        .agg(F.expr("sum(births) AS national_births"))
    )
    # Safe to broadcast: one row per year of the edition.
    joined = attach(zone_totals, F.broadcast(national_totals), ["year"])
    return joined.withColumn("weight", F.expr("births / national_births"))


def find_exclusive_names(counts: DataFrame) -> DataFrame:
    """Count, per department, year and sex, the national names found in no other department."""
    # Compare codes by hash: min and max on strings would require a sort-based aggregation.
    zone_hash = F.expr(
        f"IF(level = '{DEPARTMENT}' AND zone IS NOT NULL, xxhash64(zone), NULL)"
    )
    with_hash = filter_by_level(counts, NATION, DEPARTMENT).withColumn(
        "code", zone_hash
    )
    names = with_hash.groupBy(*COHORT_KEYS, "name").agg(
        F.expr(f"any(level = '{NATION}') AS is_national"),
        F.expr("IF(min(code) = max(code), min(code), NULL) AS code"),
    )
    # Non-exclusive names are grouped under a null code so they count towards the cohort total.
    name_counts = names.filter("is_national").groupBy(*COHORT_KEYS, "code").count()
    departments = (
        with_hash.filter("code IS NOT NULL")
        .select(*COHORT_KEYS, "code", "zone")
        .distinct()
    )
    zone_counts = (
        name_counts.unionByName(departments, allowMissingColumns=True)
        .groupBy(*COHORT_KEYS, "code")
        .agg(
            F.expr("max(zone) AS zone"),
            F.expr("coalesce(sum(count), 0) AS n_exclusive"),
        )
    )
    national_names = F.sum("n_exclusive").over(Window.partitionBy(*COHORT_KEYS))
    return (
        zone_counts.select(
            "zone", *COHORT_KEYS, "n_exclusive", national_names.alias("national_names")
        )
        .filter("zone IS NOT NULL")
        .withColumn("exclusive_share", F.try_divide("n_exclusive", "national_names"))
    )


def compute_location_quotients(counts: DataFrame) -> DataFrame:
    """Divide each name's share in a zone by its share across that level, per decade and sex."""
    group_keys = ["decade", "sex"]
    with_decade = counts.withColumn("decade", decade("year"))
    name_totals = total_by(
        with_decade, ["zone", *group_keys, "name"], "births"
    ).withColumn(
        "name_births", F.sum("births").over(Window.partitionBy(*group_keys, "name"))
    )
    zone_totals = total_by(with_decade, ["zone", *group_keys], "births").select(
        "zone",
        *group_keys,
        F.col("births").alias("zone_births"),
        F.sum("births").over(Window.partitionBy(*group_keys)).alias("all_births"),
    )
    return attach(name_totals, zone_totals, ["zone", *group_keys]).selectExpr(
        "zone",
        *group_keys,
        "name",
        "births",
        "births / zone_births AS zone_share",
        "name_births / all_births AS overall_share",
        "zone_share / overall_share AS quotient",
    )


def compute_zone_similarity(counts: DataFrame) -> DataFrame:
    """Compute pairwise cosine similarity of name counts between zones of one level, per decade."""
    with_decade = counts.withColumn("decade", decade("year"))
    return cosine_matrix(with_decade, "decade", "zone", SERIES_KEYS, "births")
