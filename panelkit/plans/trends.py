"""Popularity trends for individual names.

``national_df`` always holds valid staged rows at the national level; duplicate rows are summed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.edition import NATION, YEARS
from panelkit.functions.periods import Span, decade, consecutive_runs
from panelkit.operators import smoothing
from panelkit.operators.clustering import refine_clusters
from panelkit.operators.groups import top_k_per_group, total_by, with_share
from panelkit.operators.hierarchy import aggregate_per_level
from panelkit.operators.neighbours import NeighbourSearch
from panelkit.operators.series import (
    lagged_totals,
    peak_period,
    summarise_presence,
    compute_turnover,
)
from panelkit.operators.vectors import sparse_vectors
from panelkit.plans.staging import (
    COHORT_KEYS,
    SERIES_KEYS,
    filter_by_level,
    add_year_pushdown_barrier,
)
from panelkit.sources.scratch import eager_checkpoint


def compute_yearly_shares(
    national_df: DataFrame, share_col: str = "share"
) -> DataFrame:
    """Compute each name's births per observed year and its share of that year and sex's total."""
    # Small enough to broadcast: two rows per year of the edition.
    totals_df = F.broadcast(total_by(national_df, COHORT_KEYS, "births"))
    yearly_df = total_by(national_df, [*SERIES_KEYS, "year"], "births")
    return with_share(yearly_df, totals_df, COHORT_KEYS, "births", share_col)


def find_peak_years(national_df: DataFrame) -> DataFrame:
    """Find each name's peak year by births and by share. Share is not skewed by baby booms."""
    return (
        compute_yearly_shares(national_df)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.expr("sum(births) AS total_births"),
            peak_period("year", "births").alias("peak_year"),
            F.expr("max(births) AS peak_births"),
            peak_period("year", "share").alias("peak_share_year"),
            F.expr("max(share) AS peak_share"),
        )
    )


def find_top_movers(
    national_df: DataFrame, years: Span = YEARS, k: int = 10
) -> DataFrame:
    """Find the top ``k`` names by year-over-year gain and by loss in births, per year and sex."""
    deltas_df = lagged_totals(
        national_df, SERIES_KEYS, "year", "births", n_lags=1
    ).selectExpr(
        "*", "births - lag_1 AS delta", "IF(delta > 0, 'up', 'down') AS direction"
    )
    changed_df = deltas_df.filter(
        f"delta != 0 AND year > {years.first} AND year <= {years.last}"
    )
    group_keys = [*COHORT_KEYS, "direction"]
    return top_k_per_group(
        changed_df, group_keys, [F.abs("delta").desc(), "name"], k
    ).selectExpr(
        *group_keys, "place", "name", "births", "lag_1 AS previous_births", "delta"
    )


def compute_name_turnover(national_df: DataFrame, years: Span = YEARS) -> DataFrame:
    """Count active, new, returning and churned names per year and sex."""
    return compute_turnover(
        national_df, ["sex"], "name", "year", years
    ).withColumnRenamed("n_present", "n_names")


def find_unisex_names(national_df: DataFrame) -> DataFrame:
    """Return each name's female share for the decades in which it was given to both sexes."""
    agg_exprs = aggregate_per_level(
        "sum(births)", "sex", {"female_births": "F", "male_births": "M"}
    )
    decade_totals_df = national_df.groupBy("name", decade("year")).agg(*agg_exprs)
    unisex_df = decade_totals_df.filter(
        "female_births IS NOT NULL AND male_births IS NOT NULL"
    )
    return unisex_df.withColumn(
        "female_share", F.expr("female_births / (female_births + male_births)")
    )


def compute_series_coverage(published_df: DataFrame, years: Span = YEARS) -> DataFrame:
    """Count the published years in each name's series and report the gaps between them."""
    gap_lengths = F.transform(
        consecutive_runs("holes"), lambda run: run["last"] - run["first"] + 1
    )
    presence_df = summarise_presence(published_df, SERIES_KEYS, "year", years)
    return presence_df.withColumn(
        "longest_gap", F.zeroifnull(F.array_max(gap_lengths))
    ).selectExpr(
        *SERIES_KEYS,
        "bigint(last_year - first_year + 1 - size(holes)) AS n_published",
        f"({len(years)} - n_published) / {len(years)} AS filled_share",
        "first_year",
        "last_year",
        "array_join(holes, ',') AS missing_years",
        "longest_gap",
    )


def compute_zero_filled_shares(staged_df: DataFrame, years: Span = YEARS) -> DataFrame:
    """Compute the zero-filled share of the national series, per sex and overall (``all``).

    Includes every name and sex in the series, even those that are null or have no published year.
    """
    national_df = add_year_pushdown_barrier(filter_by_level(staged_df, NATION))
    published_year = F.expr(
        "IF(name IS NULL OR sex IS NULL OR births IS NULL, NULL, year)"
    )
    masked_df = national_df.withColumn("year", published_year)
    bitmaps_df = masked_df.groupBy(*SERIES_KEYS).agg(years.bitmap("year").alias("map"))
    n_years_sql = "aggregate(map, 0, (n, word) -> n + bit_count(word)) AS n_years"
    totals_df = (
        bitmaps_df.selectExpr("explode(array(sex, 'all')) AS sex", n_years_sql)
        .groupBy("sex")
        .agg(F.expr("count(*) AS n_series"), F.expr("sum(n_years) AS n_published"))
    )
    return totals_df.selectExpr(
        "*",
        f"n_series * {len(years)} - n_published AS n_filled",
        "n_filled / (n_filled + n_published) AS filled_share",
    )


def find_similar_curves(
    national_df: DataFrame, years: Span = YEARS, k: int = 5
) -> DataFrame:
    """Find each name's ``k`` nearest neighbours of the same sex by yearly birth curve shape."""
    vectors_df = sparse_vectors(
        national_df, SERIES_KEYS, F.col("year") - years.first, "births"
    )
    return NeighbourSearch(width=len(years), k=k).run(
        vectors_df, pool="sex", item="name"
    )


def cluster_generations(
    national_df: DataFrame, years: Span = YEARS, k: int = 8
) -> DataFrame:
    """Cluster names into ``k`` generations by their distribution of births across decades.

    Clusters are initialized from the names' peak decades, so they are numbered oldest to newest.
    """
    first_decade = years.first // 10
    last_decade = years.last // 10
    vectors_df = sparse_vectors(
        national_df, SERIES_KEYS, F.expr(f"int(year DIV 10) - {first_decade}"), "births"
    )
    peak_index_sql = "array_min(transform(entries, entry -> (-entry.value, entry.position AS at))).at"
    profiles_df = eager_checkpoint(
        vectors_df.selectExpr(
            "*",
            "aggregate(entries.value, 0L, (total, value) -> total + value) AS births",
            f"10 * ({peak_index_sql} + {first_decade}) AS peak_decade",
        )
    )
    decade_counts = dict(profiles_df.groupBy("peak_decade").count().collect())
    era_indicators = (
        f"int(peak_decade >= {start})"
        for start in _choose_era_starts(decade_counts, k)[1:]
    )
    seeded_df = profiles_df.withColumn(
        "era", F.expr(" + ".join(["0", *era_indicators]))
    )
    return refine_clusters(seeded_df, last_decade - first_decade + 1, "era", k).drop(
        "era"
    )


def _choose_era_starts(decade_counts: dict[int, int], k: int) -> list[int]:
    """Return the start decades of up to ``k`` eras, using 20-year bins and halving the largest."""
    split_points = [
        start for start in decade_counts if start % 20 and start - 10 in decade_counts
    ]
    bin_starts = sorted(
        decade_counts.keys() - split_points,
        key=lambda start: (-decade_counts[start], start),
    )
    split_points.sort(
        key=lambda start: (-min(decade_counts[start], decade_counts[start - 10]), start)
    )
    return sorted([*bin_starts, *split_points][:k])


def backtest_forecasts(
    national_df: DataFrame, years: Span = YEARS, n_held_out: int = 5
) -> DataFrame:
    """Forecast each holdout year from the previous five, training only on pre-holdout years."""
    holdout = Span(years.last - n_held_out + 1, years.last)

    def build_lag_features(first_year: int, last_year: int) -> DataFrame:
        history_df = national_df.filter(
            f"year BETWEEN {first_year - smoothing.N_LAGS} AND {last_year}"
        )
        lagged_df = lagged_totals(
            history_df, SERIES_KEYS, "year", "births", smoothing.N_LAGS
        )
        return lagged_df.filter(
            f"year BETWEEN {first_year} AND {last_year} AND {' + '.join(smoothing.LAGS)} > 0"
        )

    model = smoothing.fit(
        build_lag_features(years.first + smoothing.N_LAGS, holdout.first - 1), "births"
    )
    return smoothing.predict(
        build_lag_features(holdout.first, holdout.last), model
    ).selectExpr(
        *SERIES_KEYS, "year", "births", "lag_1 AS previous_births", "predicted"
    )
