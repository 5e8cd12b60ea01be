"""Versioned tables with atomic overwrites of the whole table, daily partitions or individual parts.

Spark's overwrite modes delete before writing, so an interrupted job can leave a partial table, and a table cannot
be overwritten from itself. Here, data is written to a new directory, and a small manifest listing the current
directories is committed last. Readers see either the old or the new snapshot. Concurrent writers are not supported.
"""

import json
from collections import deque
from collections.abc import Callable, Container, Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from facetide.sources import files
from facetide.sources.scratch import cached
from facetide.sources.tables import conform_to_schema, create_literal_df, table_writer

_DAY_COLUMN = "day"
_UNPARTITIONED_KEY = "all"
_MAX_TRACKED_LOADS = 100
_PARTS_PER_MERGE = 8
_MIN_TIMESTAMP = -(2**62)

# A long-running writer deletes its own directories once they have been unreferenced for this many versions.
_VERSIONS_KEPT_FOR_READERS = 50


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    folders: dict[str, str] = field(default_factory=dict)
    recent_loads: list[str] = field(default_factory=list)
    clock: tuple[str | None, int, int] = (None, _MIN_TIMESTAMP, _MIN_TIMESTAMP)

    def data_folders(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders.values()}


class VersionedTable:
    """A versioned table at ``path``, optionally partitioned by ``day``, a string expression over its columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._day = day
        self._version = 0
        self._own_folders: list[files.ManagedPath] = []
        self._recently_used: deque[set[str]] = deque(maxlen=_VERSIONS_KEPT_FOR_READERS)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._manifest().version > 0

    def has_load(self, load: str) -> bool:
        """Return whether ``load`` was committed recently."""
        return load in self._manifest().recent_loads

    def folders(self) -> dict[str, str]:
        """Return the current directory of each partition, for readers that do not use this class."""
        return {
            day: f"{self.path}/{folder}"
            for day, folder in self._manifest().folders.items()
        }

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories left by earlier runs. The table's owner is responsible for cleanup."""
        referenced = self._manifest().data_folders()
        names = files.list_names(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("data-") and name not in referenced
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if nothing has been committed."""
        return self._read(self._manifest().folders.values())

    def read_days(self, days: Container[str]) -> DataFrame:
        """Read the given daily partitions of the current snapshot. Others are pruned without listing their files."""
        return self._read(
            folder for day, folder in self._manifest().folders.items() if day in days
        )

    def replace(self, df: DataFrame, load: str | None = None) -> None:
        """Overwrite the whole table with ``df``, unless ``load`` was committed recently."""
        manifest = self._manifest()
        if load not in manifest.recent_loads:
            self._commit(manifest, self._write(df), load)

    def replace_days(self, df: DataFrame, days: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``df`` and drop any others listed in ``days``. The rest are untouched."""
        self._replace_days(self._manifest(), df, set(days))

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load: str | None = None,
    ) -> None:
        """Commit ``merge_fn(existing_df, changes)``, reading and rewriting only the affected partitions.

        A recently merged ``load`` is skipped, so replaying a micro-batch is idempotent.
        """
        manifest = self._manifest()
        if load in manifest.recent_loads:
            return
        if self._day is None:
            merged_df = merge_fn(self._read(manifest.folders.values()), changes)
            self._commit(manifest, self._write(merged_df), load)
            return
        with cached(changes):
            days = {row[0] for row in changes.select(self._day).distinct().collect()}
            if days:
                existing_df = self._read(
                    folder for day, folder in manifest.folders.items() if day in days
                )
                self._replace_days(manifest, merge_fn(existing_df, changes), days, load)

    def add(
        self, df: DataFrame, compact_fn: Callable[[DataFrame], DataFrame], load: str
    ) -> None:
        """Append ``df`` as a new part, unless ``load`` was committed recently. Readers see all parts.

        Compaction is tiered: every eighth part is compacted with the previous seven, and likewise at each higher
        tier. Both the part count and the write amplification therefore grow logarithmically with the number of loads.
        """
        manifest = self._manifest()
        if load in manifest.recent_loads:
            return
        part_number, span = max(map(int, manifest.folders), default=0) + 1, 1
        while part_number % (span * _PARTS_PER_MERGE) == 0:
            span *= _PARTS_PER_MERGE
        retained = {
            part: folder
            for part, folder in manifest.folders.items()
            if int(part) <= part_number - span
        }
        if to_compact := [
            folder for part, folder in manifest.folders.items() if part not in retained
        ]:
            df = compact_fn(
                self._read(to_compact).union(conform_to_schema(df, self.schema))
            )
        self._commit(
            manifest,
            retained | {str(part_number): self._write(df)[_UNPARTITIONED_KEY]},
            load,
        )

    def clear(self, load: str) -> None:
        """Truncate the table."""
        self._commit(self._manifest(), {}, load)

    def advance_clock(self, timestamp: int | None, load: str) -> tuple[int, int]:
        """Advance the stream watermark stored in the manifest to ``timestamp`` and return its old and new values.

        The watermark never decreases, and a replayed ``load`` gets the same values as its first attempt.
        """
        manifest = self._manifest()
        last_load, previous, current = manifest.clock
        if load != last_load:
            previous = current
            current = current if timestamp is None else max(current, timestamp)
            self._commit(
                replace(manifest, clock=(load, previous, current)), manifest.folders
            )
        return previous, current

    def _replace_days(
        self,
        manifest: _Manifest,
        df: DataFrame,
        days: set[str],
        load: str | None = None,
    ) -> None:
        if self._day is None or _UNPARTITIONED_KEY in manifest.folders:
            raise ValueError(f"{self.path} is not divided by day")
        retained = {
            day: folder for day, folder in manifest.folders.items() if day not in days
        }
        self._commit(manifest, retained | self._write(df), load)

    def _manifest(self) -> _Manifest:
        """Read the latest manifest. The directory is listed once; later calls only probe for higher versions."""
        if not self._version:
            names = files.list_names(self.spark, f"{self.path}/_manifests")
            self._version = max(
                (
                    int(name.partition(".")[0])
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        while files.exists(self.spark, self._manifest_path(self._version + 1)):
            self._version += 1
        if not self._version:
            return _Manifest()
        return _Manifest(
            **json.loads(
                files.read_text_file(self.spark, self._manifest_path(self._version))
            )
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{version:012d}.json"

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new data directory and return the relative path of each partition."""
        folder = files.ManagedPath(self.spark, self.path, "data")
        self._own_folders.append(folder)
        conformed_df = conform_to_schema(df, self.schema)
        if self._day is None:
            table_writer(conformed_df).parquet(folder.path)
            return {_UNPARTITIONED_KEY: folder.name}
        table_writer(conformed_df.withColumn(_DAY_COLUMN, self._day)).partitionBy(
            _DAY_COLUMN
        ).parquet(folder.path)
        names = (
            name
            for name in files.list_names(self.spark, folder.path)
            if name.startswith(f"{_DAY_COLUMN}=")
        )
        return {name.partition("=")[2]: f"{folder.name}/{name}" for name in names}

    def _commit(
        self, base: _Manifest, folders: dict[str, str], load: str | None = None
    ) -> None:
        loads = (
            [*base.recent_loads, load][-_MAX_TRACKED_LOADS:]
            if load
            else base.recent_loads
        )
        manifest = _Manifest(base.version + 1, folders, loads, base.clock)
        if not files.write_text_if_absent(
            self.spark,
            self._manifest_path(manifest.version),
            json.dumps(asdict(manifest)),
        ):
            raise RuntimeError(f"another writer changed {self.path} meanwhile")
        self._recently_used.append(manifest.data_folders())
        referenced = set().union(*self._recently_used)
        for folder in [
            folder for folder in self._own_folders if folder.name not in referenced
        ]:
            folder.remove()
            self._own_folders.remove(folder)
