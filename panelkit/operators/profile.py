"""Per-column statistics for any flat table, including quartiles for integer columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from panelkit.functions.text import literal_sql
from panelkit.operators.concentration import percentiles
from panelkit.operators.groups import union_all
from panelkit.operators.ordering import with_running_totals

QUARTILES = {"q25": 25, "q50": 50, "q75": 75}

# 2**14 registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def distinct_sketch(column: Column) -> Column:
    """Aggregate non-null values into a mergeable HyperLogLog sketch of their distinct count."""
    # Hash first to support any data type and to count empty strings, which the sketch would skip.
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), SKETCH_PRECISION
    )


def exact_profile(df: DataFrame) -> DataFrame:
    """Return one row per column: null share, distinct count, min, max, mean, stddev and quartiles.

    Each column is scanned separately into value counts, from which all statistics are derived.
    Quartiles are computed from running totals, so no task has to hold all of a column's values.
    """
    histograms = {field: _value_counts(df, field) for field in df.schema}
    profile = union_all(
        _exact_statistics(counts, field) for field, counts in histograms.items()
    )
    integer_histograms = [
        counts for field, counts in histograms.items() if _is_integer(field)
    ]
    if not integer_histograms:
        return profile.withColumns(
            {name: F.lit(None).cast("int") for name in QUARTILES}
        )
    cumulative = with_running_totals(
        union_all(integer_histograms).filter("value IS NOT NULL"),
        ["column_name"],
        ["value"],
        {"repeats": F.col("repeats")},
    )
    quartiles = cumulative.groupBy("column_name").agg(*percentiles(QUARTILES))
    return profile.join(quartiles, "column_name", "left")


def approximate_profile(df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Return one row of statistics per column, using fixed-size sketches and no sorting.

    Values are pre-aggregated in generated code, so sketches process value counts instead of every
    row. Counts, min and max are exact. The distinct count is an estimate, and each quartile has a
    relative rank error of about ``1 / accuracy``.
    """
    return union_all(
        _approximate_statistics(_value_counts(df, field), field, accuracy)
        for field in df.schema
    )


def _is_integer(field: StructField) -> bool:
    return isinstance(field.dataType, IntegralType)


def _quote_field_name(field: StructField) -> str:
    return "`" + field.name.replace("`", "``") + "`"


def _value_counts(df: DataFrame, field: StructField) -> DataFrame:
    counts = df.groupBy(F.expr(f"{_quote_field_name(field)} AS value")).count()
    name_sql = literal_sql(field.name)
    return counts.selectExpr(f"{name_sql} AS column_name", "value", "count AS repeats")


def _exact_statistics(counts: DataFrame, field: StructField) -> DataFrame:
    decimal_sql = f"CAST({'value' if _is_integer(field) else 'NULL'} AS DECIMAL(19, 0))"
    sums = counts.selectExpr(
        "coalesce(sum(repeats), 0) AS n_rows",
        "coalesce(sum(repeats) FILTER (WHERE value IS NOT NULL), 0) AS n",
        "count(value) AS n_distinct",
        "CAST(min(value) AS STRING) AS min_value",
        "CAST(max(value) AS STRING) AS max_value",
        f"sum({decimal_sql} * repeats) AS total",
        f"try_sum(try_multiply({decimal_sql} * repeats, {decimal_sql})) AS squares",
    )
    # Centre the exact sums on the mean's integer part to avoid catastrophic cancellation.
    centred = sums.selectExpr(
        "*",
        "total DIV nullif(n, 0) AS centre",
        "CAST(total - CAST(centre AS DECIMAL(19, 0)) * n AS BIGINT) AS excess",
        "CAST(squares - try_multiply(centre, total + excess) AS DOUBLE) AS spread",
    )
    return centred.selectExpr(
        f"{literal_sql(field.name)} AS column_name",
        f"{literal_sql(field.dataType.simpleString())} AS data_type",
        "n_rows",
        "try_divide(n_rows - n, n_rows) AS null_share",
        "n_distinct",
        "min_value",
        "max_value",
        "try_divide(CAST(total AS DOUBLE), n) AS mean",
        "sqrt(try_divide(spread - try_divide(excess, n) * excess, n - 1)) AS stddev",
    )


def _approximate_statistics(
    counts: DataFrame, field: StructField, accuracy: int
) -> DataFrame:
    quartiles_sql = "CAST(NULL AS ARRAY<INT>)"
    if _is_integer(field):
        counts = _with_sample_counts(counts, 100 * accuracy)
        fractions = ", ".join(str(percent / 100) for percent in QUARTILES.values())
        quartiles_sql = f"percentile_approx(vote, array({fractions}), {accuracy})"
    return counts.select(
        F.expr(f"{literal_sql(field.name)} AS column_name"),
        F.expr("coalesce(sum(repeats), 0) AS n_rows"),
        F.expr("coalesce(sum(IF(value IS NULL, repeats, 0)), 0) AS n_null"),
        F.expr("CAST(min(value) AS STRING) AS min_value"),
        F.expr("CAST(max(value) AS STRING) AS max_value"),
        F.hll_sketch_estimate(distinct_sketch(F.col("value"))).alias("approx_distinct"),
        *(
            F.expr(f"{quartiles_sql}[{index}] AS {name}")
            for index, name in enumerate(QUARTILES)
        ),
    )


def _with_sample_counts(counts: DataFrame, sample_size: int) -> DataFrame:
    """Expand value counts into a proportional sample of up to about ``sample_size`` values.

    Spark's quantile sketch does not support weights, so values are repeated in ``vote`` instead.
    Fractional sample counts are rounded up or down by hash. Only a value's first row keeps its
    ``repeats``, to avoid double counting.
    """
    non_null_count = counts.selectExpr("sum(IF(value IS NULL, 0, repeats))").scalar()
    scaled_count = F.col("repeats") * F.least(
        F.try_divide(F.lit(sample_size), non_null_count), F.lit(1.0)
    )
    sample_count = F.floor(
        scaled_count + F.pmod(F.xxhash64("value"), F.lit(2**53)) / 2**53
    ).cast("int")
    samples = F.posexplode_outer(F.array_repeat("value", sample_count)).alias(
        "number", "vote"
    )
    return counts.select("*", samples).withColumn(
        "repeats", F.expr("IF(number > 0, 0, repeats)")
    )
