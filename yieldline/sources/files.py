"""Basic file operations for any file system that Spark can access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Files:
    """Hadoop FileSystem wrapper for paths under ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of ``path``, as required by the catalog."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(
            entries[index].getPath().getName() for index in range(len(entries))
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def size_and_age(self, path: str) -> tuple[int, int]:
        """Return the total bytes under ``path`` and its modification time in epoch milliseconds."""
        hadoop_path = self._path(path)
        return (
            self._system.getContentSummary(hadoop_path).getLength(),
            self._system.getFileStatus(hadoop_path).getModificationTime(),
        )

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small UTF-8 file. Fails if the file already exists."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, contents: bytes) -> None:
        """Write a small binary file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(contents)
        finally:
            stream.close()

    def move(self, source: str, destination: str) -> None:
        """Move a file or folder. Fails if ``destination`` already exists."""
        new_path = self._path(destination)
        self._system.mkdirs(new_path.getParent())
        if self.exists(destination) or not self._system.rename(
            self._path(source), new_path
        ):
            raise FileExistsError(f"cannot move {source} to {destination}")

    def make_folder(self, folder: str) -> None:
        """Create a folder and any missing parents. Fails if the folder already exists."""
        if self.exists(folder) or not self._system.mkdirs(self._path(folder)):
            raise FileExistsError(f"cannot create {folder}")

    def remove(self, folder: str) -> None:
        """Recursively delete a folder that the caller created."""
        self._system.delete(self._path(folder), True)

    def remove_at_exit(self, folder: str) -> None:
        """Mark a folder that the caller created for deletion when the application exits."""
        self._system.deleteOnExit(self._path(folder))
