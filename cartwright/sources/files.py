"""File system operations that Spark has no API for, on any Hadoop-compatible file system."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class StorageFolder:
    """A directory on shared storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(str(path))
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def qualified_path(self) -> str:
        """Return the normalized absolute path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def holds(self, name: str) -> bool:
        """Return whether the directory contains a file or subdirectory with this name."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        statuses = self._files.listStatus(self._path)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def file_paths(self) -> Iterator[str]:
        """Recursively yield the path of every file, relative to this directory."""
        stack = [("", self._path)]
        while stack:
            prefix, directory = stack.pop()
            for status in self._files.listStatus(directory):
                path = status.getPath()
                if status.isDirectory():
                    stack.append((f"{prefix}{path.getName()}/", path))
                else:
                    yield prefix + path.getName()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def stamp(self, name: str) -> str:
        """Return a fingerprint (path, mtime, size) that changes when the entry is rewritten."""
        status = self._files.getFileStatus(self._hadoop_path(self._path, name))
        size = self._files.getContentSummary(status.getPath()).getLength()
        return f"{status.getPath().toString()} {status.getModificationTime()} {size}"

    def read_text(self, name: str) -> str:
        """Return the contents of a small file as text."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file; raise ``FileExistsError`` if it already exists."""
        tmp_path = self._hadoop_path(self._path, f".{uuid4().hex}.draft")
        stream = self._files.create(tmp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            tmp_path, self._hadoop_path(self._path, name)
        ):
            raise FileExistsError(f"{self.qualified_path()}/{name}")

    def remove_child(self, name: str) -> None:
        """Recursively delete a subdirectory that the caller created."""
        self._files.delete(self._hadoop_path(self._path, name), True)
