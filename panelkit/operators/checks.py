"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from panelkit.functions.periods import Span
from panelkit.functions.text import full_match
from panelkit.operators.series import period_coverage
from panelkit.sources.scratch import checkpoint_and_count

# Maximum number of (hash, bitmap) pairs that is safe to broadcast, at 16 bytes each.
MAX_DUPLICATE_CANDIDATES = 5_000_000

# DataFrames that already have this flag column are not screened for duplicates again.
DUPLICATE_CANDIDATE_COLUMN = "_may_repeat"


def count_by(
    df: DataFrame, keys: Sequence[str | Column], weight: str | None = None
) -> DataFrame:
    """Count rows per group as ``n_rows``, or sum the ``weight`` column if given."""
    return df.groupBy(*keys).agg(
        (F.sum(weight) if weight else F.count("*")).alias("n_rows")
    )


def find_null_values(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return each row once per null required column, identified by a leading ``column_name``."""
    null_cols = F.array_compact(
        F.array(*(F.when(F.isnull(name), name) for name in required_cols))
    )
    incomplete_df = df.filter(reduce(or_, map(F.isnull, required_cols)))
    return incomplete_df.select(F.explode(null_cols).alias("column_name"), "*")


def find_unaccepted_values(
    df: DataFrame, column: str, accepted_values: Sequence[str]
) -> DataFrame:
    """Return ``(column_name, bad_value, n_rows)`` for non-null values not in ``accepted_values``."""
    keys = [F.lit(column).alias("column_name"), F.col(column).alias("bad_value")]
    return count_by(df.filter(~F.col(column).isin(*accepted_values)), keys)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return duplicate keys with their ``n_rows``. Nulls are treated as equal."""
    return count_by(df, keys, weight).filter("n_rows > 1")


def find_duplicate_candidates(
    df: DataFrame,
    series_keys: Sequence[str],
    period_col: str,
    max_candidates: int = MAX_DUPLICATE_CANDIDATES,
) -> DataFrame:
    """Return a small superset of the rows with a duplicate series and integer period.

    Shuffling every key to check uniqueness is the most expensive step of a build, so this prefilter
    shuffles only a hash and a bitmap per series and 64-period bucket. A bucket can contain
    duplicates only if it has more rows than set bits. If there are too many candidate buckets to
    broadcast, all rows are returned.
    """
    if DUPLICATE_CANDIDATE_COLUMN not in df.columns:
        df, _ = mark_duplicate_candidates(
            df, series_keys, period_col, DUPLICATE_CANDIDATE_COLUMN, max_candidates
        )
    return df.filter(DUPLICATE_CANDIDATE_COLUMN).drop(DUPLICATE_CANDIDATE_COLUMN)


def mark_duplicate_candidates(
    df: DataFrame,
    series_keys: Sequence[str],
    period_col: str,
    flag_col: str,
    max_candidates: int = MAX_DUPLICATE_CANDIDATES,
    tolerated: Column | None = None,
) -> tuple[DataFrame, float]:
    """Flag possible duplicates in ``flag_col`` without shuffling the input rows.

    Returns all rows and the ratio of flagged keys to rows. ``tolerated`` optionally gives the
    number of duplicates allowed for a row; keys within that limit may be left unflagged.
    See :func:`find_duplicate_candidates` for the algorithm.
    """
    hashed_df = df.withColumn(
        "_stretch", F.xxhash64(*series_keys, F.shiftright(period_col, 6))
    )
    period_bit = f"shiftleft(1L, coalesce(`{period_col}`, 0) & 63)"
    buckets_df = hashed_df.groupBy("_stretch").agg(
        F.expr("count(*) AS n_rows"),
        F.expr(f"count(*) - bit_count(bit_or({period_bit})) AS surplus"),
        F.expr(f"bit_or({period_bit}) AS seen"),
        F.expr(f"bit_or({period_bit}) ^ bit_xor({period_bit}) AS even"),
        (F.lit(0) if tolerated is None else F.min(tolerated)).alias("tolerated"),
    )
    # Each period with an even row count has at least one duplicate. If those account for the whole
    # surplus, all other periods are unique. They also bound any one period's duplicate count: the
    # surplus minus one for every other even-count period.
    may_exceed_tolerance = F.expr(
        "surplus - greatest(bit_count(even) - 1, 0) > tolerated"
    )
    candidate_bitmap = F.when(
        may_exceed_tolerance, F.expr("IF(surplus = bit_count(even), even, seen)")
    )
    observation = Observation()
    candidate_ratio = F.expr("sum(bit_count(_periods)) / sum(n_rows) AS share")
    observed_df = buckets_df.withColumn("_periods", candidate_bitmap).observe(
        observation, candidate_ratio
    )
    candidates_df, n_candidates = checkpoint_and_count(
        observed_df.select("_stretch", "_periods").dropna()
    )
    if not 0 < n_candidates <= max_candidates:
        return df.withColumn(flag_col, F.lit(n_candidates > 0)), float(n_candidates > 0)
    joined_df = hashed_df.join(F.broadcast(candidates_df), "_stretch", "left")
    flagged_df = joined_df.withColumn(
        flag_col, F.expr(f"(coalesce(_periods, 0L) & {period_bit}) != 0")
    )
    return flagged_df.drop("_stretch", "_periods"), observation.get["share"]


def find_duplicate_periods(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    max_candidates: int = MAX_DUPLICATE_CANDIDATES,
    weight: str | None = None,
) -> DataFrame:
    """Run :func:`find_duplicate_keys` with a prefilter, for keys that include a period.

    Intended for large tables in which duplicates are rare.
    """
    series_keys = [key for key in keys if key != period_col]
    return find_duplicate_keys(
        find_duplicate_candidates(df, series_keys, period_col, max_candidates),
        keys,
        weight,
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their ``n_rows``."""
    return find_duplicate_keys(df.filter(F.isnotnull(column)), [column])


def find_prefixed_values(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Return values that start with a literal prefix, with their ``n_rows``."""
    return count_by(df.filter(F.col(column).startswith(prefix)), [column])


def code_matches_level(
    level_col: str, code_col: str, patterns: Mapping[str, str]
) -> Column:
    """Check whether a code matches its level's pattern, following SQL null semantics."""
    conditions = (
        (F.col(level_col) == level) & full_match(code_col, pattern)
        for level, pattern in patterns.items()
    )
    return reduce(or_, conditions)


def find_invalid_codes(
    df: DataFrame, level_col: str, code_col: str, patterns: Mapping[str, str]
) -> DataFrame:
    """Return mismatched (level, code) pairs with their ``n_rows``, ignoring null match results."""
    return count_by(
        df.filter(~code_matches_level(level_col, code_col, patterns)),
        [level_col, code_col],
    )


def find_coverage_violations(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    first_period: int | Column,
    last_period: int,
) -> DataFrame:
    """Return groups that do not cover exactly ``first_period`` to ``last_period`` without gaps.

    ``first_period`` may depend on the keys. A group with only null periods passes.
    """
    start, end, n_distinct = map(
        F.col, (f"first_{period_col}", f"last_{period_col}", f"n_{period_col}s")
    )
    is_violation = (
        (start != first_period)
        | (end != last_period)
        | (n_distinct != end.cast("bigint") - start + 1)
    )
    return period_coverage(df, keys, period_col).drop("n_rows").filter(is_violation)


def find_incomplete_series(
    dense_df: DataFrame, keys: Sequence[str], period_col: str, span: Span
) -> DataFrame:
    """Return keys that do not have exactly one row for each period in ``span``."""
    n_periods_col = f"n_{period_col}s"
    is_incomplete = (
        f"n_rows != {len(span)} OR `{n_periods_col}` != n_rows"
        f" OR `first_{period_col}` != {span.first} OR `last_{period_col}` != {span.last}"
    )
    return (
        period_coverage(dense_df, keys, period_col)
        .filter(is_incomplete)
        .select(*keys, "n_rows", n_periods_col)
    )
