"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


def join(base_path: str, *parts: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI so that a catalog does not resolve the path against its warehouse directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the entries directly under ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the immediate subdirectories of ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return [
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.create(hadoop_path, False).close()


class OwnedPaths:
    """Registry of paths created by this process. The library never deletes any other path."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def claim(self, spark: SparkSession, path: str) -> str:
        """Register ``path`` as owned before it is created. Existing paths are not registered."""
        if not exists(spark, path):
            self._paths.add(path)
        return path

    def remove(self, spark: SparkSession, paths: list[str]) -> None:
        """Delete the ``paths`` that are owned or directly under an owned directory, and skip the rest."""
        for path in [
            path for path in paths if {path, path.rpartition("/")[0]} & self._paths
        ]:
            fs, hadoop_path = _resolve_path(spark, path)
            fs.delete(hadoop_path, True)
            self._paths.discard(path)

    def remove_all(self, spark: SparkSession) -> None:
        """Delete all owned paths."""
        self.remove(spark, list(self._paths))


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
