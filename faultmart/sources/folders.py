"""Directory helpers for any Hadoop-compatible file system."""

import re
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(name: str) -> str:
    """Escape glob metacharacters so that the name matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", name)


class Folder:
    """A thin wrapper around the Hadoop FileSystem API for listings and small marker files."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        location = self._new_path(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)
        self.path: str = self._location.toString()

    @property
    def uri(self) -> str:
        """The path as a URI, in the format of Spark's `_metadata.file_path`."""
        return self._new_path(self.path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._entry(name))

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._location).getModificationTime()

    def size_and_time(self) -> tuple[int, int]:
        """Return the size in bytes and the modification time of the file at this path."""
        status = self._files.getFileStatus(self._location)
        return status.getLen(), status.getModificationTime()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def first_files(self, limit: int) -> list[str]:
        """List non-hidden file paths recursively, stopping after `limit` files."""
        paths = []
        statuses = self._files.listFiles(self._location, True)
        while len(paths) < limit and statuses.hasNext():
            path = statuses.next().getPath().toString()
            if not re.search("/[_.]", path.removeprefix(self.path)):
                paths.append(path)
        return paths

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, without fetching the others."""
        matches = self._files.globStatus(self._entry(pattern))
        return matches[-1].getPath().getName() if matches else None

    def size_of(self, name: str) -> int:
        """Return the total size in bytes of the named file or folder."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def first_bytes(self, num_bytes: int) -> bytes:
        """Read up to `num_bytes` from the start of the file at this path."""
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._entry(f".{uuid4().hex}")
        target_path = self._entry(name)
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def _entry(self, name: str):
        return self._new_path(self._location, name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
