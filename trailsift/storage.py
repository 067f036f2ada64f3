"""Directory listing, renaming and small-file I/O on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

Paths = str | Sequence[str]


def as_list(paths: Paths) -> list[str]:
    """Normalize a single path or a sequence of paths to a list."""
    return [paths] if isinstance(paths, str) else list(paths)


def escape_glob(name: str) -> str:
    """Escape glob metacharacters in ``name`` so that readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, without scheme, host or trailing slash."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including scheme and host."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, excluding those Spark treats as hidden, or ``[]`` if it is missing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, raising ``FileExistsError`` if ``target`` already exists."""
    fs, target_path = _locate(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"could not rename {source} to {target}")


def staging_path(path: str, hidden: bool = True) -> str:
    """Return a unique sibling of ``path`` for staging a write until it is complete."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{'_' if hidden else ''}{name}.draft-{uuid.uuid4().hex}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new small file atomically by staging it and then renaming it."""
    temp_path = staging_path(path)
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_bytes(spark: SparkSession, path: str, limit: int | None = None) -> bytes:
    """Read a small file in full, or the first ``limit`` bytes of any file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        )
    finally:
        stream.close()


class ScratchPath:
    """A unique path under ``parent``, so that anything written there can be safely deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._files, self._location = _locate(spark, self.path)

    def remove(self) -> None:
        """Delete this path recursively."""
        self._files.delete(self._location, True)


class TemporaryFolder(ScratchPath):
    """A temporary directory under ``parent``, deleted on context exit or, failing that, on application shutdown."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str = "trailsift"
    ) -> None:
        super().__init__(spark, parent, prefix)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._files.cancelDeleteOnExit(self._location)
        self.remove()
