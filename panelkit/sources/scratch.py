"""Materialization of intermediate results on shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.filesystem import FileSystem, escape_glob

# Up to this many narrow rows, a single task is faster than a shuffle.
MAX_SINGLE_PARTITION_ROWS = 100_000


def get_scratch_root(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder. A cluster gets an error
    instead, because its machines would not see each other's files.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="panelkit-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def eager_checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_and_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in the same pass."""
    observation = Observation()
    return (
        eager_checkpoint(frame.observe(observation, F.count("*").alias("n_rows"))),
        observation.get["n_rows"],
    )


def checkpoint_summary(frame: DataFrame) -> DataFrame:
    """Checkpoint a summary, coalescing it if small so joins and aggregations avoid a shuffle."""
    checkpointed_df, n_rows = checkpoint_and_count(frame)
    return (
        checkpointed_df.coalesce(1)
        if n_rows <= MAX_SINGLE_PARTITION_ROWS
        else checkpointed_df
    )


def materialize_to_parquet(frame: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame to Parquet to give the planner accurate size statistics.

    Intended for a join side that is usually small but unbounded. Spark broadcasts it if it is
    below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise. Adaptive query
    execution would only make that choice after the large side had been shuffled.
    """
    return _round_trip_parquet(frame, new_scratch_path(frame.sparkSession, "lookup"))


@contextmanager
def briefly_measured(
    frame: DataFrame, options: Mapping | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize_to_parquet`, with writer ``options``. Deletes the files on exit."""
    path = new_scratch_path(frame.sparkSession, "lookup")
    try:
        yield _round_trip_parquet(frame, path, options)
    finally:
        FileSystem(frame.sparkSession, path).remove(path)


def _round_trip_parquet(
    frame: DataFrame, path: str, options: Mapping | None = None
) -> DataFrame:
    frame.write.options(**(options or {})).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(escape_glob(path))
