"""Zone metrics and comparisons across geographic levels."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.edition import (
    DEPARTMENT,
    LAST_YEAR,
    LEVELS,
    NATION,
    REGION,
    edition_years,
)
from panelkit.plans import geography
from panelkit.queries.inputs import (
    NATIONAL_SQL,
    STAGED_SQL,
    VALID_COUNTS_SQL,
    ZONED_SQL,
    load_staged_counts,
    load_valid_counts,
    load_zone_counts,
)
from panelkit.queries.models import gap_sql
from panelkit.sources.tables import read_table


def level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return birth totals and row counts per year and sex, pivoted by geographic level."""
    return geography.level_totals(load_staged_counts(spark, data_dir))


LEVEL_TOTALS_SQL = f"""
SELECT year, sex,
       (sum(births) FILTER (level = 'FRANCE'))::BIGINT AS national_births,
       (sum(births) FILTER (level = 'REG'))::BIGINT AS regional_births,
       (sum(births) FILTER (level = 'DEP'))::BIGINT AS departmental_births,
       count(*) FILTER (level = 'FRANCE') AS national_rows,
       count(*) FILTER (level = 'REG') AS regional_rows,
       count(*) FILTER (level = 'DEP') AS departmental_rows
FROM ({STAGED_SQL}) GROUP BY year, sex
"""


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's label, row count, total births, distinct name count and year coverage."""
    zones = read_table(spark, data_dir, "geo_zones")
    return geography.zone_summary(load_staged_counts(spark, data_dir), zones)


ZONE_SUMMARY_SQL = f"""
SELECT level, zone, libelle AS label, count(*) AS n_rows, sum(births)::BIGINT AS births,
       count(DISTINCT name) AS n_names, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS n_years
FROM ({STAGED_SQL}) LEFT JOIN geo_zones ON level = niveau_geographique AND zone = geographie
GROUP BY level, zone, libelle
"""


def ambiguous_zone_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone codes used at more than one geographic level."""
    return geography.find_ambiguous_codes(load_staged_counts(spark, data_dir))


AMBIGUOUS_CODES_SQL = f"""
SELECT zone, count(DISTINCT level) AS n_levels,
       string_agg(DISTINCT level, ',' ORDER BY level) AS levels, count(*) AS n_rows
FROM ({STAGED_SQL}) WHERE zone IS NOT NULL AND level IN ('FRANCE', 'REG', 'DEP')
GROUP BY zone HAVING n_levels > 1
"""


def missing_zone_years(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return missing year ranges for each zone in ``geo_zones``, including zones with no rows."""
    zones = read_table(spark, data_dir, "geo_zones")
    staged = load_staged_counts(spark, data_dir)
    return geography.find_missing_zone_years(staged, zones, edition_years(last_year))


MISSING_ZONE_YEARS_SQL = f"""
WITH missing AS (
    SELECT niveau_geographique AS level, geographie AS zone,
           unnest(generate_series(greatest(premiere_annee, 1900), 2025))::INTEGER AS year
    FROM geo_zones
    EXCEPT SELECT level, zone, year FROM ({STAGED_SQL})
)
SELECT level, zone, min(year) AS from_year, max(year) AS to_year, count(*)::INTEGER AS n_years
FROM (
    SELECT *, year - row_number() OVER (PARTITION BY level, zone ORDER BY year) AS stretch
    FROM missing
)
GROUP BY level, zone, stretch
"""


def stored_rank_audit(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Count the source ranks that are inconsistent with the birth counts, per zone."""
    return geography.find_rank_inversions(load_zone_counts(spark, data_dir, last_year))


RANK_CONTRADICTIONS_SQL = f"""
WITH counts AS (FROM ({VALID_COUNTS_SQL}) WHERE level IS NOT NULL AND zone IS NOT NULL)
SELECT level, zone, count(*) AS n_rows, count(*) FILTER (rank IS NULL) AS n_unranked,
       count(*) FILTER (EXISTS (
           FROM counts AS other
           WHERE other.level = own.level AND other.zone = own.zone AND other.year = own.year
             AND other.sex = own.sex AND other.births < own.births AND other.rank < own.rank
       )) AS n_contradicted
FROM counts AS own GROUP BY level, zone
"""


def gap_by_decade(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Summarize the share of national births missing from regional totals, per decade."""
    return geography.gap_by_decade(
        load_valid_counts(spark, data_dir, last_year, NATION, REGION)
    )


GAP_BY_DECADE_SQL = f"""
SELECT decade, count(*) AS n_groups, avg(gap_share) AS mean_gap, max(gap_share) AS max_gap,
       first(year ORDER BY gap_share DESC, year, sex) AS max_year,
       first(sex ORDER BY gap_share DESC, year, sex) AS max_sex
FROM ({gap_sql(VALID_COUNTS_SQL, "decade, year, sex")}) WHERE gap_share IS NOT NULL GROUP BY decade
"""


def regional_gap_by_name_size(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Break down the regional gap by name frequency to show whether rare names explain it."""
    return geography.gap_by_name_size(
        load_valid_counts(spark, data_dir, last_year, NATION, REGION)
    )


GAP_BY_NAME_SIZE_SQL = f"""
WITH cases AS (
    SELECT year, sex, national_births AS nation, coalesce(regional_births, 0) AS regions
    FROM ({gap_sql(VALID_COUNTS_SQL, "year, sex, name")}) WHERE national_births IS NOT NULL
)
SELECT year, sex, (10 ** (length(nation::VARCHAR) - 1))::BIGINT AS size_class,
       count(*) AS n_names, count(*) FILTER (regions = 0) AS n_in_no_region,
       sum(nation)::BIGINT AS national_births, sum(regions)::BIGINT AS regional_births,
       sum(nation - regions) / sum(nation) AS gap_share
FROM cases GROUP BY ALL
"""


def unexplained_name_gaps(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return names and years whose regional gap cannot be explained by rounding and suppression."""
    counts = load_valid_counts(spark, data_dir, last_year, NATION, REGION)
    zones = read_table(spark, data_dir, "geo_zones")
    return geography.find_unexplained_gaps(counts, zones, edition_years(last_year))


UNEXPLAINED_GAPS_SQL = f"""
WITH cases AS (
    SELECT year, sex, name,
           coalesce(sum(births) FILTER (level = 'FRANCE'), 0)::BIGINT AS national_births,
           coalesce(sum(births) FILTER (level = 'REG'), 0)::BIGINT AS regional_births,
           count(*) FILTER (level = 'REG') AS regional_rows
    FROM ({VALID_COUNTS_SQL}) GROUP BY ALL
), ranges AS (
    SELECT *, regional_births - 2 * regional_rows AS low,
           regional_births + 2 * greatest(regional_rows, (
               SELECT count(*) FROM geo_zones
               WHERE niveau_geographique = 'REG' AND premiere_annee <= year
           )) AS high
    FROM cases
)
SELECT * EXCLUDE (low, high),
       if(national_births > high, national_births - 2 - high, national_births + 2 - low) AS excess
FROM ranges WHERE national_births - 2 > high OR national_births + 2 < low
"""


def department_region_gap(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compare each region's births with the sum over its departments, per year."""
    counts = load_valid_counts(spark, data_dir, last_year, REGION, DEPARTMENT)
    return geography.compute_department_region_gap(
        counts, read_table(spark, data_dir, "geo_zones")
    )


DEPARTMENT_REGION_GAP_SQL = f"""
WITH counts AS ({ZONED_SQL}),
regions AS (
    SELECT zone AS region, year, sum(births)::BIGINT AS regional_births
    FROM counts WHERE level = 'REG' GROUP BY ALL
), departments AS (
    SELECT parent_code AS region, year, sum(births)::BIGINT AS departmental_births,
           count(DISTINCT zone) AS n
    FROM counts JOIN geo_zones ON level = niveau_geographique AND zone = geographie
    WHERE level = 'DEP' AND parent_code IS NOT NULL GROUP BY ALL
)
SELECT region, year, regional_births, departmental_births, coalesce(n, 0) AS n_departments,
       (regional_births - departmental_births) / regional_births AS gap_share
FROM regions FULL JOIN departments USING (region, year)
"""


def zone_weights(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute each region's and department's share of national births, per year."""
    return geography.compute_zone_weights(
        load_valid_counts(spark, data_dir, last_year, *LEVELS)
    )


ZONE_WEIGHTS_SQL = f"""
SELECT level, zone, year, births, national_births, births / national_births AS weight
FROM (
    SELECT level, zone, year, sum(births)::BIGINT AS births
    FROM ({ZONED_SQL}) WHERE level IN ('REG', 'DEP') GROUP BY ALL
) LEFT JOIN (
    SELECT year, sum(births)::BIGINT AS national_births FROM ({NATIONAL_SQL}) GROUP BY year
) USING (year)
"""


def zone_exclusive_names(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Count nationally listed names found in only one department, per department, year and sex."""
    return geography.find_exclusive_names(
        load_valid_counts(spark, data_dir, last_year, NATION, DEPARTMENT)
    )


EXCLUSIVE_NAMES_SQL = f"""
WITH nation AS ({NATIONAL_SQL}),
sightings AS (
    SELECT zone, year, sex, name, count(*) OVER (PARTITION BY year, sex, name) AS n_zones
    FROM ({ZONED_SQL}) WHERE level = 'DEP'
), exclusive AS (
    SELECT zone, year, sex, count(nation.births) FILTER (n_zones = 1) AS n_exclusive
    FROM sightings LEFT JOIN nation USING (year, sex, name) GROUP BY zone, year, sex
)
SELECT zone, year, sex, n_exclusive, coalesce(n, 0) AS national_names,
       n_exclusive / n AS exclusive_share
FROM exclusive LEFT JOIN (SELECT year, sex, count(*) AS n FROM nation GROUP BY ALL)
USING (year, sex)
"""


def regional_specialties(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute each name's location quotient (regional vs. overall share) per region and decade."""
    return geography.compute_location_quotients(
        load_zone_counts(spark, data_dir, last_year, REGION)
    )


LOCATION_QUOTIENTS_SQL = f"""
SELECT *, births / sum(births) OVER (PARTITION BY decade, sex, zone) AS zone_share,
       sum(births) OVER (PARTITION BY decade, sex, name)
           / sum(births) OVER (PARTITION BY decade, sex) AS overall_share,
       zone_share / overall_share AS quotient
FROM (
    SELECT zone, decade, sex, name, sum(births)::BIGINT AS births
    FROM ({ZONED_SQL}) WHERE level = 'REG' GROUP BY ALL
)
"""


def department_similarity(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute the cosine similarity of name counts for each pair of departments, per decade."""
    return geography.compute_zone_similarity(
        load_zone_counts(spark, data_dir, last_year, DEPARTMENT)
    )


DEPARTMENT_SIMILARITY_SQL = f"""
WITH profiles AS (
    SELECT decade, zone, name, sex, sum(births) AS n
    FROM ({ZONED_SQL}) WHERE level = 'DEP' GROUP BY ALL
), norms AS (
    SELECT decade, zone, sqrt(sum(n * n)) AS norm FROM profiles GROUP BY ALL
), pairs AS (
    SELECT decade, a.zone AS zone_a, b.zone AS zone_b, a.norm * b.norm AS scale
    FROM norms AS a JOIN norms AS b USING (decade) WHERE a.zone < b.zone
), dots AS (
    SELECT decade, a.zone AS zone_a, b.zone AS zone_b, count(*) AS shared, sum(a.n * b.n) AS dot
    FROM profiles AS a JOIN profiles AS b USING (decade, name, sex) GROUP BY ALL
)
SELECT decade, zone_a, zone_b, coalesce(shared, 0) AS n_shared,
       coalesce(dot, 0) / scale AS similarity
FROM pairs LEFT JOIN dots USING (decade, zone_a, zone_b)
"""
