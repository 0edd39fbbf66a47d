"""File operations that Spark's reader and writer lack, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    fs.create(path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to `target`, which must not already exist."""
    fs, path = _get_fs_and_path(spark, source)
    if exists(spark, target) or not fs.rename(path, _get_fs_and_path(spark, target)[1]):
        raise OSError(f"Can't move {source} to {target}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a temporary folder created by this run."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.delete(path, True)


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of all files under a folder."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
