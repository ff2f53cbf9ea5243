"""Path utilities for any Hadoop-compatible file system: HDFS, an object store or local disk."""

import re

from pyspark.sql import SparkSession


class MissingInputError(FileNotFoundError):
    """Raised when a required input path does not exist."""


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` (literal or glob), raising `MissingInputError` if it matches nothing."""
    if not (exists(spark, path) or glob_paths(spark, path)):
        raise MissingInputError(
            f"Input not found: {path}. Check the location and the upload."
        )
    return path


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_base_folder(spark: SparkSession, path: str) -> str:
    """Return the qualified path of a folder, or of the nearest folder above a file or glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, qualify_path(spark, path))
    while not file_system.isDirectory(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toString().rstrip("/")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder within the same file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, _resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"Could not rename {path} to {new_path}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, such as a completion marker."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def prepare_output_path(spark: SparkSession, path: str) -> str:
    """Check that ``path`` is safe for Spark to overwrite and return it.

    The first call creates a hidden ownership marker next to the folder. A non-empty folder without
    a marker raises `FileExistsError`, so a mistyped path cannot overwrite unrelated data.
    """
    parent, _, name = qualify_path(spark, path).rpartition("/")
    marker_path = f"{parent}/.{name}.skyfurrow"
    if not exists(spark, marker_path):
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        if file_system.exists(hadoop_path) and len(file_system.listStatus(hadoop_path)):
            raise FileExistsError(
                f"Will not replace {path}: skyfurrow did not write it"
            )
        touch(spark, marker_path)
    return path


class OwnedFolder:
    """A folder created by the current run. A run may only delete folders that it created."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self, subfolder: str = "") -> None:
        """Delete the folder immediately, or only ``subfolder`` if given."""
        self._file_system.delete(self._location.suffix(f"/{subfolder}"), True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._file_system.deleteOnExit(self._location)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
