"""Directory utilities built on the Hadoop FileSystem API, so they work with any path Spark can read."""

from pyspark.sql import SparkSession

# Hadoop's _SUCCESS marker can be disabled, so it is accepted but not relied on.
COMMIT_MARKER = "_COMMITTED"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file rather than a directory, a glob or a missing path."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme and authority of the file system Spark resolves it to."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files in a directory and its subdirectories."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def mark_committed(spark: SparkSession, path: str) -> None:
    """Create the commit marker that flags a directory as fully written."""
    fs, marker_path = _resolve(spark, f"{path}/{COMMIT_MARKER}")
    fs.create(marker_path).close()


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether a write to the directory completed."""
    return exists(spark, f"{path}/{COMMIT_MARKER}") or exists(spark, f"{path}/_SUCCESS")


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


class ManagedFolder:
    """A directory created and owned by this run. A run may only delete directories that it owns."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._file_system, self._location = _resolve(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
