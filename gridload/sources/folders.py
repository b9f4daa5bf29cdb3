"""Directory utilities built on the Hadoop FileSystem API."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._entry("")).toUri().toASCIIString()

    def depth(self) -> int:
        """Return the number of components in the directory's absolute path."""
        return self._files.makeQualified(self._entry("")).depth()

    def has(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at ``relative_path``."""
        return self._files.exists(self._entry(relative_path))

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entry names in this directory or ``subdir``; empty if it is missing."""
        if not self.has(subdir):
            return []
        statuses = self._files.listStatus(self._entry(subdir))
        return sorted(status.getPath().getName() for status in statuses)

    def hidden_names(self) -> list[str]:
        """Recursively list relative paths of directories and non-empty files hidden from Spark."""
        hidden_paths = []
        glob_prefix = ""
        depth = self.depth()
        while self._files.globStatus(self._entry(f"{glob_prefix}*")):
            for status in self._files.globStatus(self._entry(f"{glob_prefix}[_.]*")):
                if status.isDirectory() or status.getLen():
                    hidden_paths.append(
                        status.getPath().toUri().getPath().split("/", depth + 1)[-1]
                    )
            glob_prefix += "[^_.]*/"
        return hidden_paths

    def marked(self, marker: str) -> list[str]:
        """List the sorted names of the subdirectories that contain the given marker file."""
        statuses = self._files.globStatus(self._entry(f"*/{marker}")) or []
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def create(self, relative_path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._files.create(self._entry(relative_path), False).close()

    def _entry(self, relative_path: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{relative_path}")
