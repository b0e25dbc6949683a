"""Manifest-based commit protocol for sets of files that tasks write in a custom format.

Each task attempt writes to a unique temporary name and renames the file once it is complete. Retries are idempotent,
producing the same bytes under the same final name, so it does not matter which attempt renames last. Each task reports
its files as rows, and Spark writes the rows from successful attempts to a Parquet manifest. A commit marker, written
last, points to the manifest. Readers open only the files it lists, so the commit is atomic. Nothing is ever deleted.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.filesystem import Folder

_COMMIT_MARKER = "_COMMITTED"


class FileSet:
    """A set of files in a folder accessible to both Spark and Arrow: a shared mount, HDFS or an object store."""

    def __init__(self, location: str):
        self.location = location

    @classmethod
    def create(cls, spark: SparkSession, folder: str) -> Self:
        """Create a file set for writing. The folder may contain files from a failed run, but not a committed set."""
        if Folder(spark, folder).exists(_COMMIT_MARKER):
            raise FileExistsError(f"{folder} already holds a committed set of files")
        return cls(Folder(spark, folder).qualified())

    @classmethod
    def existing(cls, spark: SparkSession, folder: str) -> Self:
        Folder(spark, folder).require(_COMMIT_MARKER)
        return cls(Folder(spark, folder).qualified())

    def commit(self, files: DataFrame) -> DataFrame:
        """Commit the set and return its manifest. `files` must already be materialized so no writer task runs again."""
        folder = Folder(files.sparkSession, self.location)
        manifest_name = f"manifest-{uuid.uuid4().hex[:12]}"
        files.write.parquet(folder / manifest_name)
        folder.add_text(_COMMIT_MARKER, manifest_name)
        return self.manifest(files.sparkSession)

    def manifest(self, spark: SparkSession) -> DataFrame:
        folder = Folder(spark, self.location)
        return spark.read.parquet(folder.pattern(folder.read_text(_COMMIT_MARKER)))

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a temporary file for writing from a task, and rename it to `name` only if the block succeeds."""
        filesystem, folder = self._arrow_folder()
        filesystem.create_dir(folder)
        temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}.pending"
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        filesystem.move(temp_path, f"{folder}/{name}")

    def reading(self, name: str) -> pa.NativeFile:
        """Open a file in the set for random-access reads from a task."""
        filesystem, folder = self._arrow_folder()
        return filesystem.open_input_file(f"{folder}/{name}")

    def _arrow_folder(self) -> tuple[fs.FileSystem, str]:
        scheme, _, path = self.location.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + path.lstrip("/")
        # Hadoop uses the `s3a` scheme for S3, while Arrow uses `s3`.
        return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{path}")
