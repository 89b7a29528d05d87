"""Directory listing and small-file I/O on any file system that Spark can access."""

import re
from collections.abc import Iterable
from contextlib import closing
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


class StorageUsage(NamedTuple):
    """File count and total size in bytes under a path."""

    n_files: int
    n_bytes: int


class FileSystem:
    """Hadoop file system wrapper for ``path``, using the session's settings and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(path).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def matches(self, pattern: str) -> bool:
        """Return whether any file or directory matches a glob pattern."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file."""
        return self._fs.isFile(self._path(path))

    def children(self, directory: str) -> list[str]:
        """List a directory's entry names, sorted, without the markers and dotfiles Spark skips."""
        if not self.exists(directory):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def usage(self, directory: str) -> StorageUsage:
        """Return the recursive file count and total size of a directory's :meth:`children`."""
        paths = (self._path(f"{directory}/{name}") for name in self.children(directory))
        summaries = [self._fs.getContentSummary(path) for path in paths]
        return StorageUsage(
            sum(s.getFileCount() for s in summaries),
            sum(s.getLength() for s in summaries),
        )

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files and directories matching a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def create_text(self, path: str, text: str | Iterable[str]) -> None:
        """Atomically create a UTF-8 file. Never overwrites an existing file."""
        self.rename(self._draft(path, text), path)

    def update_text(self, path: str, text: str) -> None:
        """Atomically create or overwrite a small UTF-8 file."""
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path(self._draft(path, text)), self._path(path), options)

    def _draft(self, path: str, text: str | Iterable[str]) -> str:
        temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}.draft"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            for chunk in [text] if isinstance(text, str) else text:
                stream.write(chunk.encode())
        return temp_path

    def create_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file to a path in an existing directory. Never overwrites an existing file."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Delete a path recursively. Use only on paths the caller created in the same run."""
        self._fs.delete(self._path(path), True)
