"""Atomic overwrites of Parquet tables and export directories.

``mode("overwrite")`` deletes the old files before the new ones exist, so an interrupted job would
leave nothing to read. Instead, each write goes to its own version directory and becomes visible
once a numbered commit in ``_commits`` references it::

    _commits/00000002.json    {"parts": {"part=1990": "v1-…/part=1990", "part=2020": "v2-…"}}
    v1-…/part=1990/…
    v2-…/part=2020/…

An append commit lists only the parts it adds. Concurrent writers are not supported. Files from
earlier runs are never deleted: :meth:`VersionedFolder.superseded` lists them for a retention job.
"""

import json
import re
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelkit.session import rebind_with_settings, clone_session
from panelkit.sources.filesystem import FileSystem, escape_glob
from panelkit.sources.folders import RECURSIVE_READ_OPTIONS
from panelkit.sources.lineage import SOURCE_SHA256

VERSION_NAME_PATTERN = re.compile("v[0-9]+-[0-9a-f]{32}")

# Keep one writer open per output partition to avoid the default per-task sort before writing.
# Also store the lineage columns in their cheapest form, regardless of the session's config.
CONCURRENT_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    f"parquet.column.statistics.enabled#{SOURCE_SHA256}": "false",
}

# Push counts down to the Parquet footers. By default Spark iterates over every row.
COUNT_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class VersionedFolder:
    """A set of named parts (files or directories) updated through atomic commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualified(root)
        self._known: dict = {"version": 0, "parts": {}}
        self._written: dict[str, set[str]] = {}

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest()["version"] > 0

    def parts(self) -> dict[str, str]:
        """Return the path of each active part, keyed by name."""
        return self._paths(self._latest())

    def note(self, key: str) -> Any:
        """Return a metadata value from the current snapshot, or None if it is not set."""
        return self._latest().get(key)

    @contextmanager
    def publish(
        self, should_retain: Callable[[str], bool] | None = None, **metadata: object
    ) -> Iterator[str]:
        """Yield a new version directory and commit its children as the active parts on exit.

        An existing part stays active only if ``should_retain`` accepts its name and no new part
        has that name. ``metadata`` holds JSON values to store in the same commit. Existing
        metadata carries over if all existing parts are retained. If the block raises, the new
        directory is deleted and nothing is committed.
        """
        snapshot = self._latest()
        version = snapshot["version"] + 1
        version_name = f"v{version}-{uuid4().hex}"
        version_dir = f"{self.root}/{version_name}"
        try:
            yield version_dir
        except Exception:
            self.files.remove(version_dir)
            raise
        retained_parts = {
            part: path
            for part, path in snapshot["parts"].items()
            if should_retain and should_retain(part)
        }
        new_parts = {
            part: f"{version_name}/{part}" for part in self.files.children(version_dir)
        }
        commit = {"version": version, "parts": retained_parts | new_parts, **metadata}
        if should_retain and retained_parts == snapshot["parts"]:
            commit |= {"parts": new_parts, "adds": True}
        self.files.create_text(self._record(version), json.dumps(commit))
        self._written[version_dir] = {f"{version_dir}/{part}" for part in new_parts}

    def superseded(self) -> list[str]:
        """List stale paths: replaced parts and orphaned output from killed jobs."""
        versions = filter(
            VERSION_NAME_PATTERN.fullmatch, self.files.children(self.root)
        )
        version_dirs = (f"{self.root}/{version}" for version in versions)
        return self._stale(
            {directory: self._children(directory) for directory in version_dirs}
        )

    def remove_own_superseded(self) -> None:
        """Delete superseded paths that were written by this instance."""
        stale = set(self._stale(self._written))
        for path in stale:
            self.files.remove(path)
        self._written = {
            directory: parts - stale
            for directory, parts in self._written.items()
            if directory not in stale
        }

    def _stale(self, parts_by_dir: Mapping[str, set[str]]) -> list[str]:
        """List each directory's inactive parts, or the directory itself if no part is active."""
        active = set(self.parts().values())
        stale = []
        for directory, parts in parts_by_dir.items():
            stale += sorted(parts - active) if parts & active else [directory]
        return stale

    def _children(self, directory: str) -> set[str]:
        return {f"{directory}/{part}" for part in self.files.children(directory)}

    def _record(self, version: int) -> str:
        return f"{self.root}/_commits/{version:08d}.json"

    def _latest(self) -> dict:
        # Streams commit frequently, so list the commit log once and then probe for newer versions.
        snapshot = self._known
        version = snapshot["version"]
        if not version and (
            commit_files := self.files.children(f"{self.root}/_commits")
        ):
            version = int(commit_files[-1].removesuffix(".json"))
        while self.files.exists(self._record(version + 1)):
            version += 1
        append_commits = []
        for commit_version in range(version, snapshot["version"], -1):
            commit = json.loads(self.files.read_text(self._record(commit_version)))
            if not commit.get("adds"):
                snapshot = commit
                break
            append_commits.append(commit)
        for commit in reversed(append_commits):
            snapshot = (
                snapshot | commit | {"parts": snapshot["parts"] | commit["parts"]}
            )
        self._known = snapshot
        return snapshot

    def _paths(self, snapshot: dict) -> dict[str, str]:
        return {part: f"{self.root}/{path}" for part, path in snapshot["parts"].items()}


class StoredTable(VersionedFolder):
    """A Parquet table with labelled partitions that can be overwritten independently."""

    WHOLE = "all"

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later writes."""
        snapshot = self._latest()
        if not snapshot["version"]:
            raise FileNotFoundError(f"No table has been written to {self.root}")
        paths = self._paths(snapshot)
        partitions = (
            paths if labels is None else paths.keys() & map(_partition_dir_name, labels)
        )
        return self._read(
            StructType.fromJson(snapshot["schema"]),
            [paths[p] for p in sorted(partitions)],
        )

    def labels(self) -> list[str]:
        """Return the labels of the active partitions."""
        return [part.removeprefix(_partition_dir_name("")) for part in self.parts()]

    def location(self) -> str:
        """Return the single data directory of a table written by :meth:`replace`."""
        return self.parts()[_partition_dir_name(self.WHOLE)]

    def replace(
        self,
        rows: DataFrame,
        apart: Column | None = None,
        expected_rows: int | None = None,
        **metadata: object,
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored result.

        Output files are partitioned by ``apart``, if given, which enables file skipping. Nothing
        is committed if the row count in the new files' footers differs from ``expected_rows``.
        """
        with self.publish(schema=rows.schema.jsonValue(), **metadata) as version_dir:
            output_dir = f"{version_dir}/{_partition_dir_name(self.WHOLE)}"
            if apart is None:
                rows.write.parquet(output_dir)
            else:
                _write_partitioned(rows, "_apart", apart, output_dir)
            if expected_rows is not None:
                if (
                    n_rows := _count_stored_rows(self.spark, output_dir)
                ) != expected_rows:
                    raise OSError(
                        f"{n_rows} rows were written instead of {expected_rows}"
                    )
        return self.read()

    def replace_diverting(
        self,
        rows: DataFrame,
        marker_column: str,
        handle_diverted: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Overwrite the table with rows whose ``marker_column`` is null, diverting the rest.

        ``rows`` is computed only once. ``handle_diverted`` receives the diverted rows and returns
        those to add back to the table. Its input stays readable until that result is written.
        """
        label = F.when(F.isnull(marker_column), self.WHOLE).otherwise("diverted")
        with self.publish(
            schema=rows.drop(marker_column).schema.jsonValue()
        ) as version_dir:
            _write_partitioned(rows, "part", label, version_dir)
            output_dir = f"{version_dir}/{_partition_dir_name(self.WHOLE)}"
            diverted_dir = f"{version_dir}/{_partition_dir_name('diverted')}"
            for directory in (output_dir, diverted_dir):
                self.files.create_folder(directory)
            handle_diverted(self._read(rows.schema, [diverted_dir])).write.mode(
                "append"
            ).parquet(output_dir)
            self.files.remove(diverted_dir)

    def replace_parts(
        self,
        rows: DataFrame,
        label: Column,
        only: Collection[str] | None = None,
        **metadata: object,
    ) -> None:
        """Partition ``rows`` by ``label`` and replace the partitions in ``only`` (default: all)."""
        replaced_parts = set(
            self.parts() if only is None else map(_partition_dir_name, only)
        )
        schema = rows.schema.jsonValue()
        with self.publish(
            lambda part: part not in replaced_parts, schema=schema, **metadata
        ) as version_dir:
            _write_partitioned(rows, "part", label, version_dir)

    def append(self, rows: DataFrame, label: str) -> None:
        """Append ``rows`` as one partition. A reused label overwrites it, so retries are safe."""
        with self.publish(
            lambda part: True, schema=rows.schema.jsonValue()
        ) as version_dir:
            rows.write.parquet(f"{version_dir}/{_partition_dir_name(label)}")

    def _read(self, schema: StructType, paths: Collection[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *map(escape_glob, paths), **RECURSIVE_READ_OPTIONS
        )


def _partition_dir_name(label: str) -> str:
    return f"part={label}"


def _count_stored_rows(spark: SparkSession, path: str) -> int:
    reader = clone_session(spark, COUNT_PUSHDOWN_SETTINGS).read.schema("any int")
    return reader.parquet(escape_glob(path), **RECURSIVE_READ_OPTIONS).count()


def _write_partitioned(
    rows: DataFrame, partition_column: str, partition_expr: Column, path: str
) -> None:
    output_df = rebind_with_settings(
        rows.withColumn(partition_column, partition_expr), CONCURRENT_WRITE_SETTINGS
    )
    output_df.write.partitionBy(partition_column).parquet(path)
