"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Writer option that enables the success marker, which some clusters disable by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class SharedPath:
    """A file or folder path whose Hadoop file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.location}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return a URI for PyArrow, which recognizes neither Spark's default file system nor the ``s3a`` scheme."""
        return (
            self._fs.makeQualified(self._path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def total_bytes(self) -> int:
        return self._fs.getContentSummary(self._path).getLength()

    def is_complete(self) -> bool:
        """Return whether this folder has a success marker, indicating a completed write."""
        return (self / SUCCESS_MARKER).exists()

    def mark_complete(self) -> None:
        """Write the success marker to this folder. The marker is empty, so it cannot be partially written."""
        (self / SUCCESS_MARKER).write_text("")

    def children(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(path.getName() for path in self._matches(pattern))

    def complete_children(self) -> list[str]:
        """Return the sorted names of the subfolders that have a success marker."""
        return sorted(
            marker.getParent().getName()
            for marker in self._matches(f"*/{SUCCESS_MARKER}")
        )

    def next_child(self, suffix: str) -> SharedPath:
        """Return the next ``<number>-<suffix>`` subfolder path, which sorts after all completed subfolders."""
        completed_names = self.complete_children()
        next_number = (
            int(completed_names[-1].partition("-")[0]) + 1 if completed_names else 1
        )
        return self / f"{next_number:09d}-{suffix}"

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: SharedPath) -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self.location} to {target.location}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_temporary_child(self, name: str) -> SharedPath:
        """Create a subfolder that is deleted when the application exits. Fail if it already exists."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.location)
        child.make_folder()
        self._fs.deleteOnExit(child._path)
        return child

    def _matches(self, pattern: str) -> list:
        return [
            status.getPath()
            for status in self._fs.globStatus((self / pattern)._path) or []
        ]
