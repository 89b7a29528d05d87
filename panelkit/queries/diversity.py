"""Name diversity and concentration metrics by zone, by name and over time."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.edition import LAST_YEAR, NATION, REGION
from panelkit.plans import diversity, marts
from panelkit.queries.inputs import (
    NATIONAL_SQL,
    ZONED_SQL,
    load_national_counts,
    load_published_counts,
    get_tuned_session,
    load_valid_counts,
    load_zone_counts,
)
from panelkit.queries.models import YEARLY_DIVERSITY_SQL, diversity_sql

_METRICS = " UNION ALL ".join(
    f"SELECT year, sex, '{metric}' AS metric, {metric}::DOUBLE AS value FROM indices"
    for metric in ("n_names", "top_ten_share", "names_to_half", "effective_names")
)


def zone_diversity(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute diversity indices per geographic level, zone, year and sex."""
    spark = get_tuned_session(spark, data_dir, "name_counts")
    return diversity.zone_diversity(load_zone_counts(spark, data_dir, last_year))


ZONE_DIVERSITY_SQL = diversity_sql(ZONED_SQL, "level, zone, year, sex")


def top_names_per_zone(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return the top ten names by birth count per zone, year and sex."""
    spark = get_tuned_session(spark, data_dir, "name_counts")
    return diversity.top_names(load_zone_counts(spark, data_dir, last_year))


TOP_NAMES_SQL = f"""
SELECT level, zone, year, sex,
       (row_number() OVER (cohort ORDER BY births DESC, name))::INTEGER AS place,
       name, births, births / sum(births) OVER cohort AS share
FROM ({ZONED_SQL})
WINDOW cohort AS (PARTITION BY level, zone, year, sex)
QUALIFY place <= 10
"""


def cumulative_name_shares(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute the concentration curve (cumulative share by name rank) per year and sex."""
    return diversity.concentration_curve(
        load_national_counts(spark, data_dir, last_year)
    )


CONCENTRATION_CURVE_SQL = f"""
SELECT year, sex, name, births, count(*) OVER ranked AS place, count(*) OVER cohort AS n_names,
       births / sum(births) OVER cohort AS share,
       sum(births) OVER ranked / sum(births) OVER cohort AS cumulative_share
FROM ({NATIONAL_SQL})
WINDOW cohort AS (PARTITION BY year, sex),
       ranked AS (PARTITION BY year, sex ORDER BY births DESC, name)
"""


def rounding_rank_bounds(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute each name's best and worst possible national rank, given that counts are rounded."""
    return diversity.rank_bounds(load_national_counts(spark, data_dir, last_year))


RANK_BOUNDS_SQL = f"""
WITH names AS ({NATIONAL_SQL})
SELECT year, sex, own.name, own.births,
       1 + count(*) FILTER (other.births - 2 > own.births + 2) AS best_place,
       count(*) FILTER (other.births + 2 >= own.births - 2) AS worst_place
FROM names AS own JOIN names AS other USING (year, sex) GROUP BY year, sex, own.name, own.births
"""


def concentration_peaks(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return the years in which each diversity index was highest and lowest, per sex."""
    published_counts = load_published_counts(spark, data_dir, last_year)
    return diversity.metric_extremes(marts.yearly_diversity(published_counts))


METRIC_EXTREMES_SQL = f"""
WITH indices AS ({YEARLY_DIVERSITY_SQL})
SELECT sex, metric, first(year ORDER BY value DESC, year) AS peak_year, max(value) AS peak_value,
       first(year ORDER BY value, year) AS low_year, min(value) AS low_value
FROM ({_METRICS}) WHERE value IS NOT NULL GROUP BY sex, metric
"""


def diversity_yearly_change(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Compute the year-over-year change in each diversity index."""
    published_counts = load_published_counts(spark, data_dir, last_year)
    return diversity.metric_changes(marts.yearly_diversity(published_counts))


METRIC_CHANGES_SQL = f"""
WITH indices AS ({YEARLY_DIVERSITY_SQL}), metrics AS ({_METRICS})
SELECT now.year, now.sex, now.metric, now.value AS current_value, past.value AS previous_value,
       now.value - past.value AS delta
FROM metrics AS now LEFT JOIN metrics AS past
  ON past.year = now.year - 1 AND past.sex = now.sex AND past.metric = now.metric
"""


def constant_perimeter_diversity(
    spark: SparkSession,
    data_dir: str,
    excluded_region: str = "06",
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Compare national diversity with and without a region whose coverage starts later."""
    counts = load_valid_counts(spark, data_dir, last_year, NATION, REGION)
    return diversity.diversity_excluding_region(counts, excluded_region)


CONSTANT_PERIMETER_SQL = f"""
WITH late AS (
    SELECT name, sex, year, births AS there FROM ({ZONED_SQL}) WHERE level = 'REG' AND zone = '06'
), names AS (
    SELECT year, sex, births::HUGEINT AS n, n - coalesce(there, 0) AS rest
    FROM ({NATIONAL_SQL}) LEFT JOIN late USING (name, sex, year)
)
SELECT year, sex, count(*) AS n_names, sum(n)::BIGINT AS births,
       sum(n) ** 2 / sum(n * n) AS effective_names, count(*) FILTER (rest > 0) AS constant_names,
       coalesce(sum(rest) FILTER (rest > 0), 0)::BIGINT AS constant_births,
       (sum(rest) FILTER (rest > 0)) ** 2 / sum(rest * rest) FILTER (rest > 0)
           AS constant_effective_names
FROM names GROUP BY year, sex
"""
