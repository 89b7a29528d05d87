"""Helpers for keying documents, materializing intermediate tables and joining findings to rows."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.scratch import briefly_measured

Materializer = Callable[[DataFrame], DataFrame]

# Composite key that identifies a document and sorts by rank. Neither column is ever null.
DOC_KEY_COLUMNS = ["doc_rank", "doc_hash"]

# Row limit for broadcasting a narrow table, equivalent to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# Intermediate tables are mostly hashes, which do not benefit from dictionary encoding.
NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": "false"}

# Approximate size of each Arrow batch sent to Python. A single large row may exceed it.
BATCH_BYTES = 1 << 21


def doc_key() -> list[Column]:
    """Return the expressions for :data:`DOC_KEY_COLUMNS`, derived from ``doc_id`` and ``text``."""
    doc_id = F.col("doc_id").cast("long")
    return [F.coalesce(doc_id, F.lit(2**63 - 1)), F.xxhash64(doc_id, "text")]


def sanitize_text() -> Column:
    """Make ``text`` safe for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select only the document key and text, to avoid name collisions with other columns."""
    return docs.select(
        *(expr.alias(name) for name, expr in zip(DOC_KEY_COLUMNS, doc_key())), "text"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, columns: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate an expensive expression once per row and add the columns derived from it."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(dict(columns(F.col(temp_col))))
        .drop(temp_col)
    )


def join_findings(
    docs: DataFrame,
    findings: DataFrame,
    columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``findings`` on the document key and add the columns derived from it.

    ``findings`` must have at most one row per document. ``columns`` receives that row as a struct,
    or null if there is no match.
    """
    temp_col = unique_column_name(docs, "found")
    join_condition = [
        expr == F.col(temp_col)[field]
        for field, expr in zip(DOC_KEY_COLUMNS, doc_key())
    ]
    joined = docs.join(
        findings.select(F.struct("*").alias(temp_col)), join_condition, "left"
    )
    return joined.withColumns(dict(columns(F.col(temp_col)))).drop(temp_col)


def apply_filter_step(
    docs: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a step that may drop rows or rewrite ``text``, preserving all other input columns."""
    result = step(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("rest"))
    )
    output_cols = (
        result.text if name.lower() == "text" else result.rest[name]
        for name in docs.columns
    )
    return result.select(*output_cols).toDF(*docs.columns)


def sample_by_hash(df: DataFrame, n_rows: int) -> DataFrame:
    """Deterministically sample up to ``n_rows`` distinct rows, regardless of partitioning.

    A limit alone would take ``n_rows`` from every partition, so a hash threshold prefilters them.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(*df.columns), 1)
    fraction = (2 * n_rows + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash <= fraction * 2.0**63)
        .distinct()
        .orderBy(row_hash)
        .limit(n_rows)
    )


def broadcast_if_small(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is within the row limit.

    For a DataFrame of collected arrays, pass the row count before aggregation as ``n_rows``.
    """
    row_count = df.count() if n_rows is None else n_rows
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


@contextmanager
def intermediate_tables() -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to shared storage and reads it back.

    The tables survive executor loss and are all deleted when the context exits.
    """
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(
            briefly_measured(df, NO_DICTIONARY_OPTIONS)
        )


@contextmanager
def tuned(spark: SparkSession, setting: str, value: int) -> Iterator[None]:
    """Temporarily override a Spark setting.

    The override is visible to other threads, so it must affect only performance.
    """
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to :data:`BATCH_BYTES` for jobs that run within the context.

    Spark's default batches reach 64 MB. Each task holds several off-heap copies of a batch, and
    the executor and its Python workers retain much of that memory during subsequent jobs.
    """
    with tuned(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
        yield
