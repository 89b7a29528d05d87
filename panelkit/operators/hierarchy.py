"""Aggregation and reconciliation of hierarchy levels that share a table but may not add up."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.functions.text import literal_sql


def aggregate_per_level(
    aggregate_sql: str, level_col: str, levels: Mapping[str, str]
) -> list[Column]:
    """Build one aggregate column per entry in ``levels``, filtered to that level's rows.

    All levels are aggregated independently in a single pass. A sum is null, not 0, when its
    level has no rows.
    """
    return [
        F.expr(
            f"{aggregate_sql} FILTER (WHERE `{level_col}` = {literal_sql(value)}) AS `{name}`"
        )
        for name, value in levels.items()
    ]


def reconcile(
    left: DataFrame, right: DataFrame, keys: Sequence[str], measures: Mapping[str, str]
) -> DataFrame:
    """Return the groups whose measures differ between two summaries, with the columns of both.

    ``measures`` maps columns of ``left`` to columns of ``right``. Null differs from any number.
    Null join keys never match, so such a group appears once for each side that contains it.
    """
    mismatch_condition = " OR ".join(
        f"`{a}` IS DISTINCT FROM `{b}`" for a, b in measures.items()
    )
    return left.join(right, list(keys), "full").filter(mismatch_condition)
