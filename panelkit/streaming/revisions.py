"""Streaming jobs for the revision feed, which contains late and duplicate records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelkit.edition import ROUNDING_STEP
from panelkit.functions.numbers import violates_rounding
from panelkit.plans.revisions import KNOWN_KIND, WHOLE_CELL, merge_revisions
from panelkit.session import ROCKSDB_STATE_SETTINGS
from panelkit.sources.store import StoredTable
from panelkit.streaming.files import start_foreach_batch


def start_merge(
    feed: DataFrame, table: StoredTable, every: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch into a revisable table, which may hold a full edition or start empty.

    The table tracks the latest revision applied to each cell, so the query itself is stateless.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_revisions(table, batch_df, f"stream-{batch_id}")

    return start_foreach_batch(
        feed.drop("motif", "received_at"), table, merge_batch, "append", every
    )


def compute_daily_quality(feed: DataFrame) -> DataFrame:
    """Count distinct revisions and quality violations per issue date, in batch or streaming."""
    is_invalid_count = F.isnull("valeur") | violates_rounding("valeur", ROUNDING_STEP)
    violations = {
        "n_late": F.expr("received_at > issued_at + INTERVAL 24 HOURS"),
        "n_bad_kind": F.expr(f"({KNOWN_KIND}) IS NOT TRUE"),
        "n_null_cell": ~F.expr(WHOLE_CELL),
        "n_bad_births": (F.col("change_kind") == "upsert") & is_invalid_count,
    }
    flagged_df = feed.select(
        "revision_id",
        F.expr("CAST(issued_at AS DATE) AS issue_day"),
        *(condition.alias(name) for name, condition in violations.items()),
    )
    return (
        flagged_df.dropDuplicates(["revision_id"])
        .groupBy("issue_day")
        .agg(
            F.expr("count(*) AS n_revisions"),
            *(F.count_if(name).alias(name) for name in violations),
        )
    )


def start_quality(
    feed: DataFrame, table: StoredTable, every: str | None = None
) -> StreamingQuery:
    """Maintain the :func:`compute_daily_quality` report.

    A watermark would drop the late revisions that the report must count, so every revision ID
    stays in state. RocksDB is therefore used unless the session already configures a state store.
    """
    conf = feed.sparkSession.conf
    for key, value in ROCKSDB_STATE_SETTINGS.items():
        conf.set(key, conf.get(key, value))

    def overwrite_report(report_df: DataFrame, batch_id: int) -> None:
        table.replace(report_df)

    return start_foreach_batch(
        compute_daily_quality(feed), table, overwrite_report, "complete", every
    )
