"""The four models of an edition and their 39 data quality checks."""

from collections.abc import Callable, Iterable, Sequence
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame

from panelkit.edition import LEVELS, SEXES, YEARS
from panelkit.functions.periods import Span
from panelkit.operators.checks import find_duplicate_values, find_unaccepted_values
from panelkit.operators.suite import WARN, Check, run_checks
from panelkit.plans import invariants as rules
from panelkit.plans import marts
from panelkit.plans.marts import NATIONAL_SERIES, REGIONAL_GAP, YEARLY_DIVERSITY
from panelkit.plans.staging import STAGED_COUNTS, compute_year_range_stats
from panelkit.session import create_local_dataframe
from panelkit.sources.scratch import checkpoint_summary


class EditionModels:
    """Lazily build and cache an edition's models and their summaries.

    ``store`` is called with each mart's name and DataFrame, and returns the DataFrame to use
    downstream. If ``checked`` is true, the staged summary and duplicate detection share one scan.
    """

    def __init__(
        self,
        staged_df: DataFrame,
        years: Span,
        store: Callable[[str, DataFrame], DataFrame],
        checked: bool = False,
    ) -> None:
        self.staged = staged_df
        self.years = years
        self._store = store
        self._checked = checked
        self._made: dict[str, Any] = {}
        self._locks: dict[str, Lock] = {}

    def series(self) -> DataFrame:
        """Return the national series."""
        return self._table(
            NATIONAL_SERIES,
            lambda: marts.national_series(
                marts.materialize_national_counts(self.staged), self.years
            ),
        )

    def diversity(self) -> DataFrame:
        """Return yearly diversity, computed from the published rows of the national series."""
        diversity_df = self._table(
            YEARLY_DIVERSITY,
            lambda: marts.yearly_diversity(self.series().filter("published")),
        )
        # Only two rows per year, so use a single partition to run the checks without a shuffle.
        return diversity_df.coalesce(1)

    def gap(self) -> DataFrame:
        """Return the regional gap, using summary totals to avoid rescanning the staged rows."""
        return self._table(
            REGIONAL_GAP, lambda: marts.regional_gap(self.staged_summary())
        )

    def staged_summary(self) -> DataFrame:
        """Return the staged counts aggregated by zone, year and sex."""
        if self._checked:
            return self._summary_and_repeats()[0]
        return self._once(
            "staged", lambda: checkpoint_summary(rules.summarize_staged(self.staged))
        )

    def repeated_cells(self) -> DataFrame:
        """Return the duplicate keys in the staged counts."""
        if self._checked:
            return self._summary_and_repeats()[1]
        return rules.repeated_cells(self.staged)

    def series_summary(self) -> DataFrame:
        """Return the national series aggregated by year and sex."""
        return self._once(
            "series", lambda: checkpoint_summary(rules.summarize_series(self.series()))
        )

    def extent(self) -> dict[str, int | None]:
        """Return :func:`compute_year_range_stats` for the staged counts, using their summary."""
        return self._once(
            "extent", lambda: compute_year_range_stats(self.staged_summary(), "n_rows")
        )

    def _summary_and_repeats(self) -> tuple[DataFrame, DataFrame]:
        return self._once(
            "screened", lambda: rules.summarize_and_find_duplicates(self.staged)
        )

    def _table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        return self._once(name, lambda: self._store(name, build_fn()))

    def _once(self, cache_key: str, build_fn: Callable[[], Any]) -> Any:
        with self._locks.setdefault(cache_key, Lock()):
            if cache_key not in self._made:
                self._made[cache_key] = build_fn()
            return self._made[cache_key]


def _build_summary_not_null_checks(
    get_summary: Callable[[EditionModels], DataFrame], columns: Iterable[str]
) -> list[Check]:
    return [
        Check(f"not_null_{column}", get_summary, f"sum(null_{column})")
        for column in columns
    ]


def _build_table_not_null_checks(
    get_table: Callable[[EditionModels], DataFrame], columns: Iterable[str]
) -> list[Check]:
    return [
        Check(f"not_null_{column}", get_table, f"count_if({column} IS NULL)")
        for column in columns
    ]


def _build_accepted_values_check(
    get_df: Callable[[EditionModels], DataFrame], column: str, values: Sequence[str]
) -> Check:
    return Check(
        f"accepted_{column}",
        lambda m: find_unaccepted_values(get_df(m), column, values),
    )


CHECKS: dict[str, list[Check[EditionModels]]] = {
    STAGED_COUNTS: [
        *_build_summary_not_null_checks(
            EditionModels.staged_summary, rules.STAGED_REQUIRED_COLUMNS
        ),
        _build_accepted_values_check(EditionModels.staged_summary, "sex", SEXES),
        _build_accepted_values_check(EditionModels.staged_summary, "level", LEVELS),
        Check("check_grain", EditionModels.repeated_cells),
        Check(
            "check_multiples_of_five", EditionModels.staged_summary, "sum(n_unrounded)"
        ),
        Check(
            "check_continuous_years",
            lambda m: rules.broken_levels(m.staged_summary(), m.years),
        ),
        Check(
            "check_zone_coverage",
            lambda m: rules.broken_zones(m.staged_summary(), m.years),
        ),
        Check(
            "check_zone_codes",
            lambda m: rules.find_invalid_zone_codes(m.staged_summary()),
        ),
        Check(
            "check_no_bucket_names",
            EditionModels.staged_summary,
            "count(DISTINCT catch_all)",
        ),
        Check(
            "check_regional_gap",
            lambda m: rules.find_implausible_gaps(m.staged_summary()),
            severity=WARN,
        ),
    ],
    NATIONAL_SERIES: [
        *_build_summary_not_null_checks(
            EditionModels.series_summary, rules.SERIES_REQUIRED_COLUMNS
        ),
        _build_accepted_values_check(EditionModels.series_summary, "sex", SEXES),
        Check(
            "check_series_complete",
            lambda m: rules.incomplete_series(m.series(), m.years),
        ),
        Check(
            "check_births_conserved",
            lambda m: rules.find_birth_total_mismatches(
                m.series_summary(), m.staged_summary()
            ),
        ),
        Check(
            "check_shares_sum_to_one",
            lambda m: rules.find_invalid_shares(m.series_summary()),
        ),
    ],
    REGIONAL_GAP: [
        *_build_table_not_null_checks(EditionModels.gap, marts.GAP_COLUMNS),
        Check("unique_year", lambda m: find_duplicate_values(m.gap(), "year")),
    ],
    YEARLY_DIVERSITY: [
        *_build_table_not_null_checks(EditionModels.diversity, marts.DIVERSITY_COLUMNS),
        _build_accepted_values_check(EditionModels.diversity, "sex", SEXES),
        Check(
            "check_diversity_coherent",
            lambda m: rules.find_inconsistent_diversity(
                m.diversity(), m.series_summary()
            ),
        ),
    ],
}

# Row count for each model, computed in the same pass as one of its checks.
ROW_COUNT_CHECKS: dict[str, Check[EditionModels]] = {
    STAGED_COUNTS: Check("n_rows", EditionModels.staged_summary, "sum(n_rows)"),
    NATIONAL_SERIES: Check("n_rows", EditionModels.series_summary, "sum(n_rows)"),
    REGIONAL_GAP: Check("n_rows", EditionModels.gap),
    YEARLY_DIVERSITY: Check("n_rows", EditionModels.diversity),
}


def build_quality_report(staged_df: DataFrame, years: Span = YEARS) -> DataFrame:
    """Run all checks on all models without stopping on failures or publishing any tables."""

    def checkpoint_if_small(name: str, df: DataFrame) -> DataFrame:
        return df if name == NATIONAL_SERIES else checkpoint_summary(df)

    spark = staged_df.sparkSession
    model_names, checks = zip(
        *(
            (model, check)
            for model, model_checks in CHECKS.items()
            for check in model_checks
        )
    )
    results = run_checks(
        spark, checks, EditionModels(staged_df, years, checkpoint_if_small)
    )
    return create_local_dataframe(
        spark,
        [
            (model, r.name, r.severity, r.violations, r.status)
            for model, r in zip(model_names, results)
        ],
        "model string, check_name string, severity string, violations bigint, status string",
    )
