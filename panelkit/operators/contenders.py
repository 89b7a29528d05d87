"""Prune rows that cannot reach a group's top k before the aggregation shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.checks import mark_duplicate_candidates
from panelkit.operators.groups import attach
from panelkit.sources.scratch import checkpoint_and_count

# Broadcast limits for the number of groups and the number of duplicate member hashes.
MAX_GROUPS = 100_000
MAX_REPEATED = 500_000


def find_top_k_candidates(
    rows: DataFrame, keys: Sequence[str], member_col: str, value: str, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return all rows of members whose total may rank in their group's top ``k``, including ties.

    Also returns each group's sum of the integer ``value`` column, computed before pruning.

    A row below its group's lower bound is needed only if its member has enough rows in the group to
    reach that bound. If there are too many groups or such members to broadcast, nothing is pruned.
    """
    bounds_df, n_groups = checkpoint_and_count(
        _compute_lower_bounds(rows, keys, member_col, value, k)
    )
    totals_df = bounds_df.select(*keys, value)
    if n_groups > MAX_GROUPS:
        return rows, totals_df
    joined_df = attach(rows, F.broadcast(bounds_df.drop(value)), keys)
    duplicate_tolerance = F.expr(
        f"IF(_floor > 0, greatest((_floor - 1) DIV `{value}` - 1, 0), NULL)"
    )
    flagged_df, _ = mark_duplicate_candidates(
        joined_df,
        [member_col],
        "_number",
        "_may_add_up",
        MAX_REPEATED,
        tolerated=duplicate_tolerance,
    )
    candidates_df = flagged_df.filter(
        f"_floor IS NULL OR `{value}` >= _floor OR _may_add_up"
    )
    return candidates_df.select(rows.columns), F.broadcast(totals_df)


def _compute_lower_bounds(
    rows: DataFrame, keys: Sequence[str], member_col: str, value: str, k: int
) -> DataFrame:
    """Compute each group's total, id (``_number``) and top-``k`` lower bound (``_floor``).

    Members are hashed into buckets, so each bucket's maximum comes from a different member. If all
    values are positive, at least ``k`` member totals therefore reach the k-th largest bucket
    maximum. Otherwise the bound is null.
    """
    n_buckets = max(2 * k, 1)
    bucketed_df = rows.withColumns(
        {
            "_lot": F.pmod(F.hash(member_col), F.lit(n_buckets)),
            "_task": F.spark_partition_id(),
        }
    )
    bucket_maxima = F.array(
        *(
            F.expr(f"max(IF(_lot = {bucket}, `{value}`, NULL))")
            for bucket in range(n_buckets)
        )
    )
    bounds_df = bucketed_df.groupBy(*keys).agg(
        F.sum(value).alias(value),
        F.when(
            F.min(value) > 0, F.get(F.sort_array(bucket_maxima, asc=False), k - 1)
        ).alias("_floor"),
        F.min("_task").alias("_task"),
    )
    # Give groups from the same input partition adjacent ids so they share each member's bitmaps.
    sorted_df = bounds_df.orderBy("_task", *keys).drop("_task")
    return sorted_df.withColumn("_number", F.monotonically_increasing_id())
