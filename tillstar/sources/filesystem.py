"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def pattern(self, relative_glob: str = "") -> str:
        """Append `relative_glob` to this folder's path, which is escaped because Spark readers treat paths as globs."""
        escaped_location = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.location)
        return f"{escaped_location}/{relative_glob}"

    def qualified(self) -> str:
        """Return the fully qualified URI, so that the location resolves the same way on every node."""
        return self._system.makeQualified(self._path()).toString()

    def _path(self, name: str = ""):
        return self._path_class(self / name)

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def require(self, name: str = "") -> None:
        if not self.exists(name):
            raise FileNotFoundError(f"Input location does not exist: {self / name}")

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted base names of the files and folders that match a glob pattern."""
        return [match.getPath().getName() for match in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the name of the last glob match, if any, without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def _glob(self, pattern: str):
        return self._system.globStatus(self._path_class(self.pattern(pattern))) or []

    def opening(self, name: str, num_bytes: int) -> bytes:
        """Read the first `num_bytes` of a file, or of the first non-empty, non-hidden file in a folder."""
        entries = self._system.listStatusIterator(self._path(name))
        while entries.hasNext():
            entry = entries.next()
            if (
                entry.isFile()
                and entry.getLen()
                and not entry.getPath().getName().startswith(("_", "."))
            ):
                with closing(self._system.open(entry.getPath())) as stream:
                    return bytes(stream.readNBytes(num_bytes))
        return b""

    def read_text(self, name: str) -> str:
        with closing(self._system.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.pending")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(content)
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(f"Another job has already written {self / name}")


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder that is deleted by `remove()` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._made = self._path()
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)
