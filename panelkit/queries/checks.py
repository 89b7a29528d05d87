"""Individual data quality checks that return their violations, and the combined quality report."""

import logging

from pyspark.sql import DataFrame, SparkSession

from panelkit.edition import LAST_YEAR, LEVELS, SEX_CODES, edition_years
from panelkit.operators.checks import (
    find_null_values,
    find_duplicate_values,
    find_unaccepted_values,
)
from panelkit.plans import invariants, marts, quality
from panelkit.queries.inputs import (
    STAGED_SQL,
    published_sql,
    load_raw_counts,
    load_staged_counts,
    staged_sql,
)
from panelkit.queries.models import diversity_sql, gap_sql, series_sql
from panelkit.sources.scratch import eager_checkpoint
from panelkit.sources.tables import read_table

log = logging.getLogger(__name__)


def _load_national_series(
    spark: SparkSession, data_dir: str, last_year: int
) -> DataFrame:
    national = marts.materialize_national_counts(load_staged_counts(spark, data_dir))
    return marts.national_series(national, edition_years(last_year))


def _with_model_ctes(
    query: str, raw_table: str = "name_counts", last_year: int = 2025
) -> str:
    """Prepend the ``edition``, ``staged``, ``series``, ``diversity`` and ``gap`` CTEs."""
    return f"""
    WITH edition AS (SELECT {last_year}),
    staged AS ({staged_sql(raw_table)}),
    series AS ({series_sql("FROM staged", last_year)}),
    diversity AS ({diversity_sql(published_sql(raw_table, last_year))}),
    gap AS ({gap_sql("FROM staged", "year")})
    {query}
    """


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows with nulls in required columns, once per null column."""
    return find_null_values(
        load_staged_counts(spark, data_dir), invariants.STAGED_REQUIRED_COLUMNS
    )


NULL_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, * FROM ({STAGED_SQL}) WHERE {column} IS NULL"
    for column in ("sex", "name", "year", "births", "level", "zone")
)


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw sex codes and geographic levels that are not among the accepted values."""
    raw = load_raw_counts(spark, data_dir)
    invalid_sex_codes = find_unaccepted_values(raw, "sexe", list(SEX_CODES))
    return invalid_sex_codes.union(
        find_unaccepted_values(raw, "niveau_geographique", LEVELS)
    )


UNACCEPTED_VALUES_SQL = """
SELECT 'sexe' AS column_name, sexe AS bad_value, count(*) AS n_rows
FROM name_counts WHERE sexe NOT IN ('1', '2') GROUP BY 2
UNION ALL
SELECT 'niveau_geographique', niveau_geographique, count(*)
FROM name_counts WHERE niveau_geographique NOT IN ('FRANCE', 'REG', 'DEP') GROUP BY 2
"""


def check_unique_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate revision IDs."""
    return find_duplicate_values(
        read_table(spark, data_dir, "count_revisions"), "revision_id"
    )


DUPLICATE_REVISIONS_SQL = """
SELECT revision_id, count(*) AS n_rows FROM count_revisions GROUP BY 1 HAVING n_rows > 1
"""


def check_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate (name, sex, year, level, zone) keys."""
    return invariants.repeated_cells(load_staged_counts(spark, data_dir))


_DUPLICATE_CELLS = """
FROM (SELECT name, sex, year, level, zone, count(*) AS n_rows FROM staged GROUP BY ALL)
WHERE n_rows > 1
"""
DUPLICATE_CELLS_SQL = _with_model_ctes(_DUPLICATE_CELLS)


def check_multiples_of_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose birth count is not a positive multiple of five."""
    return invariants.find_unrounded_counts(load_staged_counts(spark, data_dir))


_UNROUNDED_COUNTS = "FROM staged WHERE NOT (births > 0 AND births = births // 5 * 5)"
UNROUNDED_COUNTS_SQL = _with_model_ctes(_UNROUNDED_COUNTS)


def check_continuous_years(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return geographic levels whose years have gaps or do not match the edition's range."""
    return invariants.broken_levels(
        load_staged_counts(spark, data_dir), edition_years(last_year)
    )


_LEVEL_COVERAGE_VIOLATIONS = """
SELECT level, years[1] AS first_year, years[-1] AS last_year, len(years) AS n_years
FROM (
    SELECT level, list(DISTINCT year ORDER BY year) AS years
    FROM staged WHERE year IS NOT NULL GROUP BY level
)
WHERE years <> generate_series(1900, (FROM edition))
"""
LEVEL_COVERAGE_VIOLATIONS_SQL = _with_model_ctes(_LEVEL_COVERAGE_VIOLATIONS)


def check_zone_coverage(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return zones with missing years or an unexpected first or last year."""
    return invariants.broken_zones(
        load_staged_counts(spark, data_dir), edition_years(last_year)
    )


_ZONE_COVERAGE_VIOLATIONS = """
SELECT level, zone, years[1] AS first_year, years[-1] AS last_year, len(years) AS n_years,
       if(level = 'DEP' AND zone = '976' OR level = 'REG' AND zone = '06', 2012, 1900)
           AS expected_first_year
FROM (
    SELECT level, zone, list(DISTINCT year ORDER BY year) AS years
    FROM staged WHERE year IS NOT NULL GROUP BY level, zone
)
WHERE years <> generate_series(expected_first_year, (FROM edition))
"""
ZONE_COVERAGE_VIOLATIONS_SQL = _with_model_ctes(_ZONE_COVERAGE_VIOLATIONS)


def coverage_sql(last_year: int) -> dict[str, str]:
    """Build the SQL for both coverage checks up to ``last_year``, keyed by check name."""
    checks = {
        "check_continuous_years": _LEVEL_COVERAGE_VIOLATIONS,
        "check_zone_coverage": _ZONE_COVERAGE_VIOLATIONS,
    }
    return {
        name: _with_model_ctes(query, last_year=last_year)
        for name, query in checks.items()
    }


def check_zone_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zone codes whose format is invalid for their geographic level."""
    return invariants.find_invalid_zone_codes(load_staged_counts(spark, data_dir))


_INVALID_ZONE_CODES = """
SELECT level, zone, n_rows
FROM (
    SELECT level, zone, count(*) AS n_rows, zone SIMILAR TO '[0-9][0-9]' AS two_digits,
           zone IN ('2A', '2B', '971', '972', '973', '974', '975', '976') AS island
    FROM staged GROUP BY level, zone
)
WHERE CASE WHEN level = 'FRANCE' THEN zone <> 'F'
           WHEN level = 'REG' THEN NOT two_digits
           WHEN level = 'DEP' THEN NOT two_digits AND NOT island
           WHEN level IS NULL THEN zone <> 'F' AND NOT two_digits AND NOT island
           ELSE true END
"""
INVALID_ZONE_CODES_SQL = _with_model_ctes(_INVALID_ZONE_CODES)


def check_no_bucket_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catch-all placeholders that aggregate rare names."""
    return invariants.find_catch_all_names(load_staged_counts(spark, data_dir))


_CATCH_ALL_NAMES = (
    "SELECT name, count(*) AS n_rows FROM staged WHERE name[1] = '_' GROUP BY 1"
)
CATCH_ALL_NAMES_SQL = _with_model_ctes(_CATCH_ALL_NAMES)


def check_regional_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (year, sex) groups with an implausible regional gap. Violations only log a warning."""
    gaps = eager_checkpoint(
        invariants.find_implausible_gaps(load_staged_counts(spark, data_dir))
    )
    if n_groups := gaps.count():
        log.warning(
            "The regional gap is implausible in %d group(s) of year and sex", n_groups
        )
    return gaps


_IMPLAUSIBLE_GAPS = f"""
SELECT year, sex, national_births, regional_births,
       sign(lacking) * sign(national_births)
           * ((2000 * abs(lacking) + abs(national_births)) // nullif(2 * abs(national_births), 0))
           / 10 AS gap_pct
FROM (
    SELECT *, national_births - regional_births AS lacking
    FROM ({gap_sql("FROM staged", "year, sex")})
)
WHERE lacking < 0 OR 100 * lacking > 15 * national_births
"""
IMPLAUSIBLE_GAPS_SQL = _with_model_ctes(_IMPLAUSIBLE_GAPS)


def check_series_complete(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return names whose national series does not have exactly one row per year."""
    series = _load_national_series(spark, data_dir, last_year)
    return invariants.incomplete_series(series, edition_years(last_year))


_INCOMPLETE_SERIES = """
SELECT name, sex, len(years) AS n_rows, len(list_distinct(years)) AS n_years
FROM (SELECT name, sex, list_sort(list(year)) AS years FROM series GROUP BY name, sex)
WHERE years <> generate_series(1900, (FROM edition))
"""
INCOMPLETE_SERIES_SQL = _with_model_ctes(_INCOMPLETE_SERIES)


def check_births_conserved(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return (year, sex) groups where the national series does not reconcile with its source."""
    return invariants.find_birth_total_mismatches(
        invariants.summarize_series(_load_national_series(spark, data_dir, last_year)),
        invariants.summarize_staged(load_staged_counts(spark, data_dir)),
    )


_BIRTH_TOTAL_MISMATCHES = """
FROM (
    SELECT year, sex, sum(births)::BIGINT AS series_births,
           sum(published::INTEGER)::BIGINT AS series_rows
    FROM series GROUP BY ALL
) NATURAL FULL JOIN (
    SELECT year, sex, sum(births)::BIGINT AS source_births, count(*) AS source_rows
    FROM staged WHERE level = 'FRANCE' GROUP BY ALL
)
WHERE (series_births = source_births AND series_rows = source_rows) IS NOT TRUE
"""
BIRTH_TOTAL_MISMATCHES_SQL = _with_model_ctes(_BIRTH_TOTAL_MISMATCHES)


def check_shares_sum_to_one(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return (year, sex) groups whose national shares fall outside [0, 1] or do not sum to 1."""
    series = _load_national_series(spark, data_dir, last_year)
    return invariants.find_invalid_shares(invariants.summarize_series(series))


_INVALID_SHARES = """
FROM (
    SELECT year, sex, fsum(share) AS share_sum, min(share) AS share_min, max(share) AS share_max
    FROM series GROUP BY ALL
)
WHERE NOT (share_min >= 0 AND share_max <= 1 AND share_sum BETWEEN 1 - 1e-9 AND 1 + 1e-9)
"""
INVALID_SHARES_SQL = _with_model_ctes(_INVALID_SHARES)


def check_diversity_coherent(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return diversity rows that are missing, duplicated, out of range or contradict the series."""
    series = _load_national_series(spark, data_dir, last_year)
    diversity = marts.yearly_diversity(series.filter("published"))
    return invariants.find_inconsistent_diversity(
        diversity, invariants.summarize_series(series)
    )


_INCONSISTENT_DIVERSITY = """
FROM diversity
NATURAL JOIN (SELECT year, sex, count(*) AS n_rows FROM diversity GROUP BY ALL)
NATURAL FULL JOIN (SELECT year, sex, sum(births)::BIGINT AS series_births FROM series GROUP BY ALL)
WHERE (n_rows = 1 AND births = series_births) IS NOT TRUE
   OR least(top_ten_share, 1 - top_ten_share, names_to_half - 1, n_names - names_to_half) < 0
   OR least(effective_names - 1, n_names - effective_names) < -1e-9
"""
INCONSISTENT_DIVERSITY_SQL = _with_model_ctes(_INCONSISTENT_DIVERSITY)


def quality_report(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Report the violation count and status of all 39 checks on the current edition."""
    return quality.build_quality_report(
        load_staged_counts(spark, data_dir), edition_years(last_year)
    )


def _not_null_checks_sql(model: str, columns: str) -> dict[str, str]:
    return {
        f"not_null_{col}": f"FROM {model} WHERE {col} IS NULL"
        for col in columns.split()
    }


def _accepted_sex_check_sql(model: str) -> dict[str, str]:
    return {
        "accepted_sex": f"SELECT DISTINCT sex FROM {model} WHERE sex NOT IN ('M', 'F')"
    }


_VIOLATION_QUERIES = {
    "stage_counts": {
        **_not_null_checks_sql("staged", "sex name year births level zone"),
        **_accepted_sex_check_sql("staged"),
        "accepted_level": (
            "SELECT DISTINCT level FROM staged WHERE level NOT IN ('FRANCE', 'REG', 'DEP')"
        ),
        "check_grain": _DUPLICATE_CELLS,
        "check_multiples_of_five": _UNROUNDED_COUNTS,
        "check_continuous_years": _LEVEL_COVERAGE_VIOLATIONS,
        "check_zone_coverage": _ZONE_COVERAGE_VIOLATIONS,
        "check_zone_codes": _INVALID_ZONE_CODES,
        "check_no_bucket_names": _CATCH_ALL_NAMES,
        "check_regional_gap": _IMPLAUSIBLE_GAPS,
    },
    "national_series": {
        **_not_null_checks_sql("series", "name sex year births published share"),
        **_accepted_sex_check_sql("series"),
        "check_series_complete": _INCOMPLETE_SERIES,
        "check_births_conserved": _BIRTH_TOTAL_MISMATCHES,
        "check_shares_sum_to_one": _INVALID_SHARES,
    },
    "yearly_diversity": {
        **_not_null_checks_sql(
            "diversity",
            "year sex n_names births top_ten_share names_to_half effective_names",
        ),
        **_accepted_sex_check_sql("diversity"),
        "check_diversity_coherent": _INCONSISTENT_DIVERSITY,
    },
    "regional_gap": {
        **_not_null_checks_sql("gap", "year national_births regional_births gap_share"),
        "unique_year": "SELECT year FROM gap GROUP BY year HAVING count(year) > 1",
    },
}


def report_sql(raw_table: str, last_year: int) -> str:
    """Build the SQL for an edition's quality report."""
    violation_counts_sql = " UNION ALL ".join(
        f"SELECT '{model}' AS model, '{name}' AS check_name, count(*) AS violations FROM ({sql})"
        for model, checks in _VIOLATION_QUERIES.items()
        for name, sql in checks.items()
    )
    query = f"""
    SELECT model, check_name, if(check_name = 'check_regional_gap', 'warn', 'error') AS severity,
           violations, if(violations = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
    FROM ({violation_counts_sql})
    """
    return _with_model_ctes(query, raw_table, last_year)


def model_row_counts_sql(raw_table: str, last_year: int) -> str:
    """Build the SQL that counts the rows in each of an edition's models."""
    query = """
    SELECT 'stage_counts' AS model, count(*) AS n_rows FROM staged
    UNION ALL SELECT 'national_series', count(*) FROM series
    UNION ALL SELECT 'yearly_diversity', count(*) FROM diversity
    UNION ALL SELECT 'regional_gap', count(*) FROM gap
    """
    return _with_model_ctes(query, raw_table, last_year)


QUALITY_REPORT_SQL = report_sql("name_counts", 2025)
