"""Reconcile the names file with the civil registry, which counts all births regardless of name.

``counts_df`` and ``national_df`` hold valid staged rows; duplicate rows are summed.
``registry_df`` is the ``birth_totals`` table; duplicate rows are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.edition import (
    DEPARTMENT,
    MAX_ROUNDING_ERROR,
    ROUNDING_STEP,
    SEX_CODES,
    YEARS,
)
from panelkit.functions.numbers import relative_gap
from panelkit.functions.periods import Span
from panelkit.functions.text import recode_sql
from panelkit.operators.groups import attach, total_by
from panelkit.plans.staging import COHORT_KEYS, filter_by_level
from panelkit.plans.trends import compute_yearly_shares
from panelkit.sources.scratch import materialize_to_parquet


def _prepare_commune_births(registry_df: DataFrame, years: Span) -> DataFrame:
    deduped_df = registry_df.filter(years.contains("annee")).distinct()
    return deduped_df.selectExpr(
        "departement AS zone", "annee AS year", "garcons", "filles"
    )


def impute_registry_nulls(registry_df: DataFrame, years: Span = YEARS) -> DataFrame:
    """Impute registry nulls within each commune so they are not mistaken for series breaks.

    Departments are forward-filled, then back-filled. Counts are derived from the other sex's count
    and the commune's overall sex ratio, falling back to the nearest years with a non-null count.
    """
    commune_window = Window.partitionBy("commune_id")
    ordered_window = commune_window.orderBy("annee")

    def get_nearest_non_nulls(column: str) -> list[Column]:
        # Use lead() with the same ordering to avoid sorting in reverse and then sorting back.
        last_non_null = F.last(column, ignorenulls=True)
        next_non_null = F.expr(f"lead({column}) IGNORE NULLS").over(ordered_window)
        same_year_value = last_non_null.over(
            ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        return [
            last_non_null.over(ordered_window),
            F.coalesce(same_year_value, next_non_null),
        ]

    def impute_count(target_col: str, other_col: str) -> Column:
        both_non_null = F.isnotnull(target_col) & F.isnotnull(other_col)
        sums = (
            F.sum(F.when(both_non_null, F.col(column))).over(commune_window)
            for column in (target_col, other_col)
        )
        prev_count, next_count = get_nearest_non_nulls(target_col)
        fallbacks = [
            F.col(other_col) * F.try_divide(*sums),
            prev_count / 2 + next_count / 2,
            prev_count,
            next_count,
        ]
        return F.round(F.coalesce(target_col, *fallbacks)).cast("long")

    deduped_df = registry_df.filter(years.contains("annee")).distinct()
    return deduped_df.withColumns(
        {
            "departement": F.coalesce(*get_nearest_non_nulls("departement")),
            "garcons": impute_count("garcons", "filles"),
            "filles": impute_count("filles", "garcons"),
        }
    )


def aggregate_official_births(
    registry_df: DataFrame, keys: Sequence[str], years: Span = YEARS
) -> DataFrame:
    """Sum registered births across sexes by ``zone``, ``year`` or both, treating nulls as zero."""
    return (
        _prepare_commune_births(registry_df, years)
        .groupBy(*keys)
        .agg(
            F.expr(
                "coalesce(sum(garcons), 0) + coalesce(sum(filles), 0) AS official_births"
            )
        )
    )


def aggregate_official_births_by_sex(
    registry_df: DataFrame, keys: Sequence[str], years: Span = YEARS
) -> DataFrame:
    """Like :func:`aggregate_official_births`, but split by ``sex``; all-null groups stay null."""
    totals_df = (
        _prepare_commune_births(registry_df, years)
        .groupBy(*keys)
        .agg(F.expr("sum(garcons) AS M"), F.expr("sum(filles) AS F"))
    )
    return totals_df.unpivot(list(keys), ["M", "F"], "sex", "official_births")


def coverage(
    national_df: DataFrame, registry_df: DataFrame, years: Span = YEARS
) -> DataFrame:
    """Compute the yearly count and share of registered births missing from the names file."""
    file_totals_df = national_df.groupBy("year").agg(
        F.expr("sum(births) AS file_births")
    )
    return file_totals_df.join(
        aggregate_official_births(registry_df, ["year"], years), "year", "full"
    ).withColumns(
        {
            "missing_births": F.expr("official_births - file_births"),
            "missing_share": relative_gap("official_births", "file_births"),
        }
    )


def compute_official_shares(
    national_df: DataFrame, registry_df: DataFrame, years: Span = YEARS
) -> DataFrame:
    """Compute each name's share of births in the file and its smaller share of all births."""
    # Small enough to broadcast: two rows per year of the edition.
    official_df = F.broadcast(
        aggregate_official_births_by_sex(registry_df, ["year"], years)
    )
    return attach(
        compute_yearly_shares(national_df, "file_share"), official_df, COHORT_KEYS
    ).withColumn(
        "official_share",
        F.expr("IF(official_births > 0, births / official_births, NULL)"),
    )


def fit_missing_share_trend(
    counts_df: DataFrame, registry_df: DataFrame, years: Span = YEARS
) -> DataFrame:
    """Fit a least-squares line per department to the yearly share of births not in the file."""
    keys = ["zone", "year"]
    official_df = aggregate_official_births(registry_df, keys, years)
    yearly_df = (
        official_df.filter("zone IS NOT NULL AND official_births > 0")
        .join(
            total_by(filter_by_level(counts_df, DEPARTMENT), keys, "births"),
            keys,
            "left",
        )
        .withColumn("missing", F.expr("1 - coalesce(births, 0) / official_births"))
    )
    trends_df = yearly_df.groupBy("zone").agg(
        F.expr("count(*) AS n_years"),
        F.expr("avg(missing) AS mean_missing_share"),
        F.expr("regr_slope(missing, year) AS slope"),
        F.expr(
            f"avg(missing) + regr_slope(missing, year) * ({years.last} - avg(year))"
            f" AS fitted_{years.last}"
        ),
    )
    return trends_df.filter("n_years > 1")


def estimate_diversity(
    national_df: DataFrame, registry_df: DataFrame, years: Span = YEARS
) -> DataFrame:
    """Estimate diversity per year and sex, including names suppressed as too rare to publish.

    A count of three rounds up to five, so births missing from the file belong to names given once
    or twice. Published counts have a rounding error of at most two. The bounds ``names_low`` and
    ``names_high`` rely only on these two facts.

    The estimate assumes the number of names given ``k`` times decays as ``k ** -tail_exponent``
    (Zipf's law), with the exponent fitted from the share of published names above the minimum
    count. This distribution is used to correct the upward rounding bias in the published counts,
    derive ``hidden_births``, and split those births into names given once and twice.
    The estimate is null if the registry total is missing or no name exceeds the minimum count.
    """
    max_error = MAX_ROUNDING_ERROR
    suppressed_counts = range(1, max_error + 1)
    lowest_bin_counts = range(max_error + 1, ROUNDING_STEP + max_error + 1)

    def build_moment_sql(counts: range, power: int = 1) -> str:
        """Return SQL for the mean of ``births ** power`` over names with births in ``counts``."""
        weighted_sum = " + ".join(f"pow({k}, {power} - tail_exponent)" for k in counts)
        total_weight = " + ".join(f"pow({k}, -tail_exponent)" for k in counts)
        return f"(({weighted_sum}) / ({total_weight}))"

    name_counts_df = total_by(national_df, [*COHORT_KEYS, "name"], "births")
    published_stats_df = name_counts_df.groupBy(*COHORT_KEYS).agg(
        F.expr("count(*) AS published_names"),
        F.expr("sum(births) AS published_births"),
        F.expr("sum(double(births) * births) AS squares"),
        F.expr(f"count_if(births <= {ROUNDING_STEP}) AS n_smallest"),
        F.expr(f"sum(IF(births > {ROUNDING_STEP}, 1 / births, 0)) AS inverses"),
    )
    # Log base 3 is the ratio of the thresholds to exceed and to reach the minimum count: 7.5 / 2.5.
    # For larger counts the power law is locally near-linear, so its slope gives the rounding bias.
    rounding_variance = (ROUNDING_STEP**2 - 1) / 12
    fitted_df = attach(
        published_stats_df,
        aggregate_official_births_by_sex(registry_df, ["year"], years),
        COHORT_KEYS,
    ).selectExpr(
        "*",
        "1 + log(3, try_divide(published_names, published_names - n_smallest)) AS tail_exponent",
        "official_births - published_births AS shortfall",
        f"n_smallest * ({ROUNDING_STEP} - {build_moment_sql(lowest_bin_counts)})"
        f" + {rounding_variance} * tail_exponent * inverses AS inflation",
        f"n_smallest * ({ROUNDING_STEP**2} - {build_moment_sql(lowest_bin_counts, 2)}) AS square_inflation",
        f"{_clip_lower_sql('shortfall + inflation', '0')} AS hidden_births",
        f"hidden_births / {build_moment_sql(suppressed_counts)} AS hidden_names",
        "pow(published_births, 2) / squares AS published_effective_names",
        "pow(published_births - inflation + hidden_births, 2)"
        f" / (squares - square_inflation + hidden_names * {build_moment_sql(suppressed_counts, 2)}) AS effective",
    )
    min_hidden_births = _clip_lower_sql(
        f"shortfall - {max_error} * published_names", "0"
    )
    max_hidden_births = _clip_lower_sql(
        f"shortfall + {max_error} * published_names", "0"
    )
    return fitted_df.selectExpr(
        *COHORT_KEYS,
        "published_names",
        "published_births",
        "official_births",
        "tail_exponent",
        "bigint(round(hidden_births)) AS hidden_births",
        f"published_names + ceil({min_hidden_births} / {max_error}) AS names_low",
        "published_names + bigint(round(hidden_names)) AS estimated_names",
        f"published_names + {max_hidden_births} AS names_high",
        "published_effective_names",
        f"{_clip_lower_sql('effective', 'published_effective_names')} AS estimated_effective_names",
    )


def evaluate_diversity_estimate(
    records_df: DataFrame, years: Span = YEARS
) -> DataFrame:
    """Evaluate :func:`estimate_diversity` against birth records that include every name.

    Applies the publisher's rounding and suppression to the counts, then returns the resulting
    estimates alongside the ground truth and their relative errors.
    """
    births_df = records_df.filter(years.contains("annee")).distinct()
    births_df = births_df.selectExpr(
        "annee AS year", f"{recode_sql('sexe', SEX_CODES)} AS sex", "prenom"
    )
    name_counts_df = materialize_to_parquet(
        births_df.dropna().groupBy(*COHORT_KEYS, F.col("prenom").alias("name")).count()
    )
    ground_truth_df = name_counts_df.groupBy(*COHORT_KEYS).agg(
        F.expr("count(*) AS true_names"),
        F.expr("pow(sum(count), 2) / sum(pow(count, 2)) AS true_effective_names"),
    )
    rounded_count = F.expr(
        f"(count + {MAX_ROUNDING_ERROR}) DIV {ROUNDING_STEP} * {ROUNDING_STEP}"
    )
    totals_df = name_counts_df.groupBy(
        F.col("year").alias("annee"), F.lit("all").alias("departement")
    ).agg(
        F.expr("sum(IF(sex = 'M', count, 0)) AS garcons"),
        F.expr("sum(IF(sex = 'F', count, 0)) AS filles"),
    )
    published_df = name_counts_df.withColumn("births", rounded_count).filter(
        "births > 0"
    )
    return (
        estimate_diversity(published_df, totals_df, years)
        .join(ground_truth_df, COHORT_KEYS)
        .selectExpr(
            *COHORT_KEYS,
            "published_names",
            "names_low",
            "estimated_names",
            "names_high",
            "true_names",
            "estimated_names / true_names - 1 AS names_error",
            "published_effective_names",
            "estimated_effective_names",
            "true_effective_names",
            "estimated_effective_names / true_effective_names - 1 AS effective_error",
        )
    )


def _clip_lower_sql(value: str, lower_bound: str) -> str:
    """Return SQL that clips ``value`` to a lower bound. Unlike ``greatest``, it preserves nulls."""
    return f"IF({value} < {lower_bound}, {lower_bound}, {value})"
