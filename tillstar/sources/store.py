"""A versioned store of Parquet tables with atomic multi-table commits.

Jobs write new Parquet folders and then publish a small manifest listing the folders that make up each table.
Readers use the latest manifest, so they never see a partial commit and a failed job needs no recovery.
Published files are never modified or deleted. Tables are plain Parquet, read with an ordinary scan: updates
and deletes are copy-on-write, rewriting the affected files without the old rows.

    <root>/<table>/v7-<random>/part-*.parquet
    <root>/_versions/000000007.json
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.joins import MAX_BROADCAST_ROWS, join_on_keys, null_safe_join
from tillstar.operators.packing import pack_keys, text_keys, unpack_keys
from tillstar.operators.sieve import prefilter_rows, split_by_prefilter
from tillstar.session import PARQUET_OPTIONS, unsorted_writes
from tillstar.sources.filesystem import Folder
from tillstar.sources.scratch import materialize_with_count
from tillstar.tables import Table, index_by_name

_MANIFEST_GLOB = "_versions/*.json"
_MANIFEST_SCHEMA = "version int, notes map<string, string>, tables map<string, array<struct<rows: bigint>>>"
_DATA_FOLDER_PATTERN = re.compile(r"v(?P<version>\d+)-[0-9a-f]{12}")
_DATA_FILE_PATTERN = re.compile(
    rf"\w+/{_DATA_FOLDER_PATTERN.pattern}/(passed=\w+/)?[^/]+$"
)


@dataclass(frozen=True)
class Segment:
    """One Parquet folder or file of a table."""

    path: str
    rows: int


def _manifest_name(version: int) -> str:
    return _MANIFEST_GLOB.replace("*", f"{version:09d}")


def _exclude_keys(df: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    if key_count <= MAX_BROADCAST_ROWS:
        return join_on_keys(df, keys, key_count, "left_anti")
    unmatched, candidates = split_by_prefilter(df, keys)
    return unmatched.unionByName(join_on_keys(candidates, keys, key_count, "left_anti"))


class Store:
    """A set of declared tables under one root folder. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, root: str, tables: Iterable[Table]):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.tables = index_by_name(*tables)
        self._seen_version = 0

    def current(self) -> Snapshot:
        """Return the latest snapshot, or version 0 with empty tables if nothing has been published."""
        # Streams publish one version per batch, so list the manifests once and then probe for newer versions.
        version = self._seen_version or int(
            (self.folder.last_match(_MANIFEST_GLOB) or "0").removesuffix(".json")
        )
        while self.folder.exists(_manifest_name(version + 1)):
            version += 1
        self._seen_version = version
        return self.at(version) if version else Snapshot(self, 0, {}, {})

    def published(self) -> Snapshot:
        """Return the latest snapshot, or raise `FileNotFoundError` if nothing has been published."""
        snapshot = self.current()
        if not snapshot.version:
            raise FileNotFoundError(
                f"Nothing has been published in {self.folder.location}"
            )
        return snapshot

    def at(self, version: int) -> Snapshot:
        """Return the snapshot published as `version`. Versions start at 1."""
        self.folder.require(_manifest_name(version))
        manifest = json.loads(self.folder.read_text(_manifest_name(version)))
        segments = {
            table: [Segment(**part) for part in parts]
            for table, parts in manifest["tables"].items()
        }
        return Snapshot(self, version, segments, manifest["notes"])

    def draft(self) -> Draft:
        """Start a draft of the next version, based on the current snapshot."""
        base = self.current()
        return Draft(self, base.version + 1, base.segments, base.notes)

    def history(self) -> DataFrame:
        """Return one row per published `version` and `table_name`, with its `notes` and `rows_written`."""
        self.published()
        manifests = self.spark.read.json(
            self.folder.pattern(_MANIFEST_GLOB), _MANIFEST_SCHEMA, multiLine=True
        )
        return manifests.selectExpr(
            "version", "notes", "explode(tables) AS (table_name, segments)"
        ).selectExpr(
            "version",
            "table_name",
            "notes",
            "reduce(segments.rows, 0L, (total, rows) -> total + rows) AS rows_written",
        )

    def unused_folders(self, versions_kept: int = 2) -> list[str]:
        """List data folders from older versions or failed jobs that no retained version references.

        The store never deletes them, because only its owner knows how long readers use a snapshot. Folders
        belonging to a draft that may still be published are excluded.
        """
        if versions_kept < 1:
            raise ValueError("At least the current version must be kept.")
        latest_version = self.current().version
        retained = [
            self.at(version)
            for version in range(1, latest_version + 1)[-versions_kept:]
        ]
        unused = []
        for table in self.tables:
            used = {
                segment.path.split("/")[1]
                for snapshot in retained
                for segment in snapshot.segments.get(table, [])
            }
            for name in self.folder.matches(f"{table}/v*"):
                match = _DATA_FOLDER_PATTERN.fullmatch(name)
                if (
                    match
                    and int(match["version"]) <= latest_version
                    and name not in used
                ):
                    unused.append(self.folder / f"{table}/{name}")
        return unused


class Snapshot(Mapping[str, DataFrame]):
    """A view of all tables in a store at one version, read with their declared schemas."""

    def __init__(
        self,
        store: Store,
        version: int,
        segments: Mapping[str, list[Segment]],
        notes: Mapping,
    ):
        self.store = store
        self.version = version
        self.segments = dict(segments)
        self.notes = dict(notes)

    def __getitem__(self, name: str) -> DataFrame:
        return self._scan(name, self.segments.get(name, []))

    def __iter__(self) -> Iterator[str]:
        return iter(self.store.tables)

    def __len__(self) -> int:
        return len(self.store.tables)

    def rows_written(self, name: str) -> int:
        """Return a table's row count as recorded at write time."""
        return sum(segment.rows for segment in self.segments.get(name, []))

    def touched_by(
        self, name: str, *wanted: DataFrame, located: bool = False
    ) -> DataFrame:
        """Return the table rows that match any `wanted` DataFrame on its columns, using null-safe equality.

        Matching keys are found in one column-pruned scan. If they fit in a broadcast, the table is not shuffled.
        Large tables are prefiltered, so even a large key set shuffles little more than the matching rows.
        Set `located` to include each row's file path as `_file`.
        """
        if not self.rows_written(name):
            return (
                self[name].withColumn("_file", F.lit(None).cast("string"))
                if located
                else self[name]
            )
        table_df = self._located(name) if located else self[name]
        candidates = (
            prefilter_rows(table_df, *wanted)
            if self.rows_written(name) > MAX_BROADCAST_ROWS
            else table_df
        )
        joined = pack_keys(candidates)
        flag_columns = [f"_wanted{index}" for index in range(len(wanted))]
        for flag, lookup in zip(flag_columns, wanted, strict=True):
            joined = null_safe_join(
                joined,
                pack_keys(lookup).distinct().withColumn(flag, F.lit(True)),
                lookup.columns,
            )
        matched_keys = joined.where(F.coalesce(*flag_columns)).select(
            *self.store.tables[name].key
        )
        keys, key_count = materialize_with_count(
            unpack_keys(matched_keys, text_keys(candidates))
        )
        # A broadcast join needs no shuffle, so prefiltering would bring no benefit.
        return join_on_keys(
            table_df if key_count <= MAX_BROADCAST_ROWS else candidates,
            keys,
            key_count,
            "left_semi",
        )

    def _scan(self, name: str, segments: Iterable[Segment]) -> DataFrame:
        table = self.store.tables[name]
        spark = self.store.spark
        paths = [
            self.store.folder.pattern(segment.path)
            for segment in segments
            if segment.rows
        ]
        return (
            spark.read.schema(table.schema).parquet(*paths)
            if paths
            else table.empty(spark)
        )

    def _located(self, name: str, segments: Sequence[Segment] = ()) -> DataFrame:
        """Read a table, or only the given segments, adding each row's file path as `_file`."""
        return self._scan(name, segments or self.segments[name]).withColumn(
            "_file", F.col("_metadata.file_path")
        )


class Draft(Snapshot):
    """The uncommitted next version of a store. Changes are visible only to the writer until `publish`."""

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with `df`."""
        self.assign(name, [self._write(name, df)])

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append `df` to a table and return the written rows."""
        return self._extend(name, [self._write(name, df)])

    def upsert(
        self,
        name: str,
        df: DataFrame,
        is_new: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert `df`, which must have one row per key, and return the written rows.

        `is_new` flags rows whose key is known to be absent from the table. They are appended without a key lookup.
        `among` is passed through to `delete`.
        """
        if is_new is None:
            added = [self._write(name, df)]
        else:
            added = self.write_split(name, df, is_new)
        self.delete(
            name,
            self._scan(name, added[-1:]).select(*self.store.tables[name].key),
            added[-1].rows,
            among,
        )
        return self._extend(name, added)

    def delete(
        self, name: str, keys: DataFrame, key_count: int, among: DataFrame | None = None
    ) -> int:
        """Delete rows matching any of the `key_count` materialized `keys` and return the number deleted.

        Rows are matched on the columns of `keys`, and only affected files are rewritten. The driver collects one
        small row per file. If there are too many keys to broadcast, only candidate rows are shuffled. Callers that
        have already read all matching rows with their `_file` can pass them as `among` to avoid another table scan.
        """
        initial_count = self.rows_written(name)
        if not initial_count or not key_count:
            return 0
        located = self._located(name) if among is None else among
        candidates = (
            prefilter_rows(located, keys) if key_count > MAX_BROADCAST_ROWS else located
        )
        affected_files = self._files(
            join_on_keys(candidates, keys, key_count, "left_semi")
        )
        if not affected_files:
            return 0
        affected_paths = {
            path
            for file in affected_files.values()
            for path in (file.path, file.path.rpartition("/")[0])
        }
        affected_segments = [
            segment for segment in self.segments[name] if segment.path in affected_paths
        ]
        unaffected_files = self._files(
            self._located(name, affected_segments).where(
                ~F.col("_file").isin(*affected_files)
            )
        )
        remaining_rows = _exclude_keys(
            self._scan(name, affected_files.values()), keys, key_count
        )
        unaffected_segments = [
            segment
            for segment in self.segments[name]
            if segment.path not in affected_paths
        ]
        self.assign(
            name,
            [
                *unaffected_segments,
                *unaffected_files.values(),
                self._write(name, remaining_rows),
            ],
        )
        return initial_count - self.rows_written(name)

    def write_split(
        self, name: str, df: DataFrame, condition: Column, *extra_columns: str
    ) -> tuple[Segment, Segment]:
        """Write `df` partitioned by `condition` in one pass, keeping `extra_columns`. Return (passed, failed)."""
        path, counts = self._new_path(name), Observation()
        flagged = self.store.tables[name].conform(
            df.withColumn("passed", condition), "passed", *extra_columns
        )
        observed = flagged.observe(
            counts, F.count("*").alias("all"), F.count_if("passed").alias("passed")
        )
        with unsorted_writes(observed.sparkSession):
            observed.write.options(**PARQUET_OPTIONS).partitionBy("passed").parquet(
                self.store.folder / path
            )
        passed = counts.get["passed"]
        return Segment(f"{path}/passed=true", passed), Segment(
            f"{path}/passed=false", counts.get["all"] - passed
        )

    def assign(self, name: str, segments: Iterable[Segment]) -> None:
        """Replace a table's contents with segments that have already been written."""
        self.segments[name] = [segment for segment in segments if segment.rows]

    def publish(self, **notes) -> Snapshot:
        """Commit all changes atomically. `notes` carry forward until a later version overwrites them."""
        self.notes |= notes
        tables = {
            name: [asdict(part) for part in parts]
            for name, parts in sorted(self.segments.items())
        }
        manifest = json.dumps(
            {"version": self.version, "notes": self.notes, "tables": tables}, indent=1
        )
        self.store.folder.add_text(_manifest_name(self.version), manifest)
        return Snapshot(self.store, self.version, self.segments, self.notes)

    def _new_path(self, name: str) -> str:
        return f"{name}/v{self.version}-{uuid.uuid4().hex[:12]}"

    def _write(self, name: str, df: DataFrame) -> Segment:
        path, counts = self._new_path(name), Observation()
        observed = (
            self.store.tables[name]
            .conform(df)
            .observe(counts, F.count("*").alias("all"))
        )
        observed.write.options(**PARQUET_OPTIONS).parquet(self.store.folder / path)
        return Segment(path, counts.get["all"])

    def _extend(self, name: str, new_segments: Sequence[Segment]) -> DataFrame:
        self.assign(name, [*self.segments.get(name, []), *new_segments])
        return self._scan(name, new_segments)

    @staticmethod
    def _files(located: DataFrame) -> dict[str, Segment]:
        counts = sorted(located.groupBy("_file").count().collect())
        return {
            path: Segment(_DATA_FILE_PATTERN.search(path)[0], row_count)
            for path, row_count in counts
        }
