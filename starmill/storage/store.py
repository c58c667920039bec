"""Atomic commits across multiple Parquet tables.

Data folders are immutable. A versioned JSON manifest lists the folders that make up each table, and readers use
the latest version, so they never see a partial commit. Inserts are appended as new folders. Updates go to *patch*
folders that override rows with the same key (merge-on-read), so a load writes only the rows it changes.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.dedup import keep_first
from starmill.operators.frames import conform_to_schema, union_all
from starmill.operators.joins import KeyFilter
from starmill.operators.upsert import INSERTED, REJECTED, UNCHANGED, UPDATED
from starmill.schema import Columns
from starmill.storage.filesystem import FileSystem
from starmill.storage.parquet import (
    DENSE_CODEC,
    DROPPED,
    Part,
    read_parts,
    write_part,
    write_split,
)

# Exceeding these thresholds triggers compaction, which keeps reads cheap regardless of the number of loads.
MAX_PARTS = 64
MAX_PATCHES = 8
MAX_PATCHED_SHARE = 0.5


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first."""


@dataclass(frozen=True)
class StoredTable:
    columns: Columns
    key: Sequence[str] = ()
    parts: tuple[Part, ...] = ()
    patches: tuple[Part, ...] = ()
    partition_by: Sequence[str] = ()

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.columns if column not in self.key]


class TableStore:
    """A snapshot of the tables at a location, from the latest manifest unless a ``version`` is given.

    Changes are made inside a ``transaction``, in which different threads may work on different tables. A location
    should have one writer at a time.
    """

    def __init__(self, spark: SparkSession, location: str, version: int | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self._files = FileSystem(spark, location)
        self._new_folders: list[str] = []
        self._emptied: list[Part] = []
        self._last_needed: dict[str, int] = {}
        self.version = self._latest_version() if version is None else version
        self.tables, self.notes = self._read_manifest()

    def read(self, name: str, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read a table's current rows. If ``key_filter`` is given, rows with other keys may be pruned."""
        table = self.tables[name]
        base_df = self._scan(table, table.parts, key_filter)
        if not table.patches:
            return base_df
        unpatched_df = base_df.join(
            self._scan(table, table.patches, key_filter), list(table.key), "anti"
        )
        return self._newest_patches(table, key_filter).unionByName(unpatched_df)

    def read_as_inserted(
        self, name: str, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Scan a table without applying patches, which is sufficient for keys and immutable columns."""
        return self._scan(self.tables[name], self.tables[name].parts, key_filter)

    def row_count(self, name: str) -> int:
        """Return a table's row count from the manifest, or 0 if the table does not exist."""
        return _row_count(self.tables[name].parts) if name in self.tables else 0

    def unused_folders(self) -> list[str]:
        """List folders that this version does not reference: superseded data and orphans from interrupted runs.

        Nothing is deleted. The owner of the location must determine whether older versions are still being read or
        a write is in progress.
        """
        used = self._used_folders()
        return [
            path
            for path in self._files.glob(f"{self.location}/data/*")
            if path.rpartition("/")[2] not in used
        ]

    def reclaim(self, retained_versions: int) -> None:
        """Delete folders written by this instance that none of the last ``retained_versions`` versions references."""
        for folder, version in list(self._last_needed.items()):
            if version <= self.version - max(retained_versions, 1):
                self._files.discard(f"{self.location}/data/{folder}")
                del self._last_needed[folder]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Atomically commit the block's changes to tables and ``notes``, or roll them back if it fails."""
        self._new_folders, self._emptied = [], []
        try:
            yield
        except BaseException:
            self._roll_back()
            raise
        try:
            self._files.publish(
                self._manifest_path(self.version + 1), self._manifest().encode()
            )
        except FileExistsError as exc:
            self._roll_back()
            raise ConcurrentWriteError(
                f"{self.location} changed after version {self.version}"
            ) from exc
        self.version += 1
        self._last_needed |= dict.fromkeys(self._used_folders(), self.version)
        for part in self._emptied:
            self._files.discard(part.folder)

    def create(
        self,
        name: str,
        columns: Columns,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        """Create a table if it is missing or empty. A non-empty table must already have the same schema."""
        table = self.tables.get(name)
        if table is None or not table.parts:
            self.tables[name] = StoredTable(
                dict(columns), key, partition_by=partition_by
            )
        elif table.columns != columns:
            raise ValueError(f"{name} exists with other columns: {table.columns}")

    def clone(self, name: str, clone_name: str) -> None:
        """Create a shallow clone named ``clone_name``. Both tables share the same folders, so no data is copied."""
        self.tables[clone_name] = self.tables[name]

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table, replacing any existing table named ``new_name``."""
        self.tables[new_name] = self.tables.pop(name)

    def drop(self, name: str) -> None:
        """Drop a table from the manifest. Its folders are kept, since clones and older versions may reference them."""
        del self.tables[name]

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows, matching columns by name, and return them as stored. In a keyed table their keys must be new."""
        part = self.write(name, df)
        self.attach(name, part)
        return self._scan(self.tables[name], [part])

    def merge(self, name: str, plan_df: DataFrame) -> dict[str, Part]:
        """Upsert rows according to their ``outcome`` column in a single pass, and return the part for each outcome.

        Rejected rows are written but not attached to any table. Unchanged rows are only counted.
        """
        changes_df = plan_df.withColumn(
            "outcome", F.nullif("outcome", F.lit(UNCHANGED))
        )
        outcomes = [INSERTED, UPDATED, REJECTED]
        partition_by = self.tables[name].partition_by
        parts = write_split(
            changes_df,
            self._new_folder(name),
            "outcome",
            outcomes,
            partition_by,
            DENSE_CODEC,
        )
        parts[UNCHANGED] = parts.pop(DROPPED)
        self.attach(name, parts[INSERTED])
        self._attach_patch(name, parts[UPDATED])
        return parts

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a table's contents. ``df`` may be derived from the table being overwritten."""
        part = self.write(name, df)
        self.tables[name] = replace(self.tables[name], parts=(), patches=())
        self.attach(name, part)

    def truncate(self, name: str) -> None:
        """Remove all rows from a table. Its parts written by this instance are deleted after the commit."""
        table = self.tables[name]
        self._emptied += table.parts
        self.tables[name] = replace(table, parts=(), patches=())

    def write(self, name: str, df: DataFrame) -> Part:
        """Stage ``df`` as a part with the table's schema and partitioning, to be attached later."""
        table = self.tables[name]
        return write_part(
            conform_to_schema(df, table.columns),
            self._new_folder(name),
            table.partition_by,
            DENSE_CODEC,
        )

    def attach(self, name: str, part: Part) -> None:
        """Add a staged part to a table, compacting the smallest parts if there are more than ``MAX_PARTS``."""
        if not part.rows:
            self._files.discard(part.folder)
            return
        table = self.tables[name]
        parts = sorted((*table.parts, part), key=lambda p: -p.rows)
        if len(parts) > MAX_PARTS:
            parts[MAX_PARTS // 2 :] = [
                self.write(name, self._scan(table, parts[MAX_PARTS // 2 :]))
            ]
        self.tables[name] = replace(table, parts=tuple(parts))

    def _attach_patch(self, name: str, patch: Part) -> None:
        if not patch.rows:
            return
        self.tables[name] = table = replace(
            self.tables[name], patches=(*self.tables[name].patches, patch)
        )
        if _row_count(table.patches) > MAX_PATCHED_SHARE * _row_count(table.parts):
            self.overwrite(name, self.read(name))
        elif len(table.patches) > MAX_PATCHES:
            self.tables[name] = replace(
                table, patches=(self.write(name, self._newest_patches(table)),)
            )

    def _scan(
        self,
        table: StoredTable,
        parts: Sequence[Part],
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        df = read_parts(self.spark, parts, table.columns, bool(table.partition_by))
        return key_filter.narrow(df, _row_count(parts)) if key_filter else df

    def _newest_patches(
        self, table: StoredTable, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        patch_dfs = [
            self._scan(table, [patch], key_filter) for patch in reversed(table.patches)
        ]
        if len(patch_dfs) == 1:
            return patch_dfs[0]
        combined_df = union_all(
            df.withColumn("_age", F.lit(age)) for age, df in enumerate(patch_dfs)
        )
        return keep_first(combined_df, table.key, ["_age"]).drop("_age")

    def _used_folders(self) -> set[str]:
        parts = (
            part
            for table in self.tables.values()
            for part in table.parts + table.patches
        )
        return {self._relative(part).partition("/")[0] for part in parts}

    def _new_folder(self, name: str) -> str:
        folder = self._files.new_folder(f"{self.location}/data", name)
        self._new_folders.append(folder)
        return folder

    def _roll_back(self) -> None:
        self.tables, self.notes = self._read_manifest()
        for folder in self._new_folders:
            self._files.discard(folder)

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/manifests/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _relative(self, part: Part) -> str:
        return part.folder.removeprefix(f"{self.location}/data/")

    def _read_manifest(self) -> tuple[dict[str, StoredTable], dict[str, Any]]:
        def to_parts(row_counts: dict[str, int]) -> tuple[Part, ...]:
            return tuple(
                Part(f"{self.location}/data/{folder}", count)
                for folder, count in row_counts.items()
            )

        if not self.version:
            return {}, {}
        manifest = json.loads(self._files.read_text(self._manifest_path(self.version)))
        tables = {
            name: StoredTable(
                **table
                | {
                    "parts": to_parts(table["parts"]),
                    "patches": to_parts(table["patches"]),
                }
            )
            for name, table in manifest["tables"].items()
        }
        return tables, manifest["notes"]

    def _manifest(self) -> str:
        def serialize_parts(parts: Iterable[Part]) -> dict[str, int]:
            return {self._relative(part): part.rows for part in parts}

        tables = {
            name: {
                **vars(table),
                "parts": serialize_parts(table.parts),
                "patches": serialize_parts(table.patches),
            }
            for name, table in self.tables.items()
        }
        return json.dumps({"tables": tables, "notes": self.notes}, indent=1)


def _row_count(parts: Iterable[Part]) -> int:
    return sum(part.rows for part in parts)
