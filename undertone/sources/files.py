"""Basic file operations for any file system that Spark is configured to use."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFolder:
    """A path on a Hadoop file system. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> HadoopFolder:
        return HadoopFolder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def make(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden file, keyed by name."""
        statuses = (
            self._file_system.listStatus(self._hadoop_path) if self.exists() else ()
        )
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in statuses
            if status.isFile()
        }
        return {
            name: size
            for name, size in sizes.items()
            if not name.startswith(("_", "."))
        }

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under the path, which must exist."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def add_file(self, name: str, content: bytes) -> str:
        """Write a new file to the folder and return its path."""
        target = self / name
        stream = self._file_system.create(target._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return target.path

    def remove(self) -> None:
        """Delete the folder recursively. Only call this on paths written by the current job."""
        self._file_system.delete(self._hadoop_path, True)

    def move_to(self, target: HadoopFolder) -> None:
        """Move the folder with a single rename, failing if the target exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"Could not move {self.path} to {target.path}")
