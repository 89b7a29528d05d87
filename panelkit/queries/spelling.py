"""Queries on special characters and spelling variants in names."""

from pyspark.sql import DataFrame, SparkSession

from panelkit.edition import LAST_YEAR
from panelkit.plans import spelling
from panelkit.queries.inputs import (
    NATIONAL_SQL,
    load_national_counts,
    load_staged_counts,
)


def special_character_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the names containing each character outside A-Z."""
    return spelling.count_special_characters(load_staged_counts(spark, data_dir))


SPECIAL_CHARACTERS_SQL = """
SELECT unicode(symbol) AS code_point, symbol, count(DISTINCT prenom) AS n_names,
       min(prenom) AS first_name
FROM (
    SELECT prenom, substring(prenom, unnest(generate_series(1, length(prenom))), 1) AS symbol
    FROM name_counts GROUP BY prenom
)
WHERE unicode(symbol) NOT BETWEEN 65 AND 90 GROUP BY symbol
"""


def accent_variant_groups(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Group national-level names that differ only in accents, case or surrounding spaces."""
    return spelling.group_accent_variants(
        load_national_counts(spark, data_dir, last_year)
    )


def spelling_families(
    spark: SparkSession, data_dir: str, last_year: int = LAST_YEAR
) -> DataFrame:
    """Cluster national-level names into connected components, linking names at edit distance 1."""
    return spelling.cluster_spelling_families(
        load_national_counts(spark, data_dir, last_year)
    )


SPELLING_FAMILIES_SQL = f"""
WITH RECURSIVE names AS (
    SELECT name, sum(births)::BIGINT AS births FROM ({NATIONAL_SQL}) GROUP BY name
), cuts AS (
    SELECT name, i, substring(name, 1, i - 1) || substring(name, i + 1) AS rest
    FROM (SELECT name, unnest(generate_series(1, length(name))) AS i FROM names)
), links AS (
    SELECT x.name AS a, y.name AS b FROM cuts AS x JOIN cuts AS y USING (i, rest)
    UNION SELECT name, rest FROM cuts WHERE rest IN (SELECT name FROM names)
    UNION SELECT rest, name FROM cuts WHERE rest IN (SELECT name FROM names)
), reached(name, relative) AS (
    SELECT name, name FROM names
    UNION SELECT name, b FROM reached JOIN links ON relative = a
)
SELECT name, births, family, count(*) OVER kin AS family_size,
       (sum(births) OVER kin)::BIGINT AS family_births
FROM names JOIN (SELECT name, min(relative) AS family FROM reached GROUP BY name) USING (name)
WINDOW kin AS (PARTITION BY family)
"""
