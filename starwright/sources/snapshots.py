"""Versioned Parquet tables with atomic, manifest-based commits.

Plain Parquet has no MERGE, and overwriting a directory while reading it destroys the data. Each
commit therefore writes to a new directory, then writes a numbered manifest listing the directories
that make up the table. If a job fails before that, the previous snapshot stays current. A table
supports one writer at a time, and this module never deletes data.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starwright.sources.catalog import CatalogEntry, Partitions
from starwright.sources.storage import (
    Folder,
    compressed_writer,
    writer_without_success_marker,
)

# Sentinel partition ID for a directory of unpartitioned data.
UNPARTITIONED = -1


@dataclass(frozen=True)
class Snapshot:
    """Metadata for one table version. Version 0 means the table has never been written.

    ``folders`` maps partition IDs to data directories. ``notes`` holds commit metadata, such as the
    last merged batch, and is committed atomically with the data it describes.
    """

    version: int = 0
    folders: Mapping[int, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    schema: Mapping[str, Any] | None = None

    def folders_but(self, dropped: Collection[int]) -> dict[int, str]:
        return {
            part_id: path
            for part_id, path in self.folders.items()
            if part_id not in dropped
        }


class Table:
    """A versioned table at ``location``, registered in the session catalog if ``name`` is set.

    If ``schema`` is omitted, it is taken from the data written. With a ``partition_column``, data
    is stored in numbered partitions that can be overwritten individually. ``shows_partitions``
    controls whether that column is exposed through the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | None = None,
        *,
        name: str | None = None,
        partition_column: str | None = None,
        shows_partitions: bool = True,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.name = name
        self.partition_column = partition_column
        self._shows_partitions = shows_partitions
        self._home = Folder(spark, location)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot for ``version``, defaulting to the current one."""
        version = self._current_version() if version is None else version
        if version == 0:
            return Snapshot()
        manifest = json.loads(self._home.read_text(_manifest_path(version)))
        folders = {
            int(part_id): folder for part_id, folder in manifest["folders"].items()
        }
        return Snapshot(version, folders, manifest["notes"], manifest["schema"])

    def exists(self) -> bool:
        return self._home.has(_manifest_path(1))

    def last_batch(self) -> int:
        """Return the last committed batch number (1-based), or 0 if there is none."""
        return self.snapshot().notes.get("batch", 0)

    def read(
        self, partitions: Collection[int] | None = None, *, version: int | None = None
    ) -> DataFrame:
        """Read a snapshot, isolated from later commits. A missing table reads as empty."""
        snapshot = self.snapshot(version)
        schema = self._schema_in(snapshot)
        folders = [
            folder
            for part_id, folder in sorted(snapshot.folders.items())
            if partitions is None or part_id in partitions
        ]
        if folders:
            return self.spark.read.schema(schema).parquet(*folders)
        null_exprs = [
            f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
        ]
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")

    def adopt(self, path: str) -> None:
        """Initialize the table from existing data, which is never copied or modified."""
        if self.exists():
            raise FileExistsError(f"there is a table at {self._home.path} already")
        source_dir = Folder(self.spark, path)
        if not source_dir.exists():
            raise FileNotFoundError(f"there is nothing to adopt at {source_dir.path}")
        self._publish(
            Snapshot(), {UNPARTITIONED: source_dir.path}, self.schema, notes={}
        )

    def replace(self, df: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``df``."""
        snapshot, df = self.snapshot(), self._conform(df)
        self._publish(snapshot, {UNPARTITIONED: self._write(df)}, df.schema, notes)

    def put_partitions(
        self,
        partitions: Mapping[int, DataFrame],
        dropped: Collection[int] = (),
        **notes: Any,
    ) -> None:
        """Remove the ``dropped`` partitions and add or overwrite ``partitions`` in one commit."""
        snapshot = self.snapshot()
        written = {
            part_id: self._write(self._conform(df))
            for part_id, df in partitions.items()
        }
        self._publish(
            snapshot,
            snapshot.folders_but(dropped) | written,
            self._schema_in(snapshot),
            notes,
        )

    def swap_partitions(
        self, dropped: Collection[int], df: DataFrame, **notes: Any
    ) -> None:
        """Replace the ``dropped`` partitions with ``df``, which must have the partition column."""
        snapshot = self.snapshot()
        column = self.partition_column
        dir_name = uuid.uuid4().hex
        schema = self._schema_in(snapshot)
        folder = f"{self._home.path}/data/{dir_name}"
        output_df = df.to(StructType([*schema, df.schema[column]]))
        compressed_writer(output_df).partitionBy(column).parquet(folder)
        written = {
            int(entry.removeprefix(f"{column}=")): f"{folder}/{entry}"
            for entry in self._partitions_in(dir_name)
        }
        retained = snapshot.folders_but(dropped)
        if conflicts := sorted(retained.keys() & written.keys()):
            raise ValueError(
                f"rows fall into partitions {conflicts}, which are not being replaced"
            )
        self._publish(snapshot, retained | written, schema, notes)

    def note(self, **notes: Any) -> None:
        """Commit metadata without changing any data."""
        self.put_partitions({}, **notes)

    def register(self) -> None:
        """Register the current snapshot in the catalog, as needed after a restart or new session."""
        if self.exists():
            self._register(self.snapshot())

    def obsolete_folders(self) -> list[str]:
        """List data directories not in the current snapshot, for a retention job to expire."""
        if not self._home.has("data"):
            return []
        prefix = f"{self._home.path}/data/"
        folders = self.snapshot().folders
        in_use = {
            path.removeprefix(prefix)
            for path in folders.values()
            if path.startswith(prefix)
        }
        # Partitions written together share a parent directory but are replaced individually.
        shared_dirs = {path.split("/")[0] for path in in_use if "/" in path}
        partitions = (
            f"{name}/{part}"
            for name in shared_dirs
            for part in self._partitions_in(name)
        )
        all_dirs = {*self._home.names_in("data"), *partitions} - shared_dirs
        return [prefix + path for path in sorted(all_dirs - in_use)]

    def _partitions_in(self, name: str) -> list[str]:
        return [entry for entry in self._home.names_in(f"data/{name}") if "=" in entry]

    def _current_version(self) -> int:
        """Find the latest version by exponential search; consecutive versions need no listing."""
        upper = 1
        while self._home.has(_manifest_path(upper)):
            upper *= 2
        lower = upper // 2
        candidates = range(lower + 1, upper)
        return lower + bisect_left(
            candidates, True, key=lambda v: not self._home.has(_manifest_path(v))
        )

    def _schema_in(self, snapshot: Snapshot) -> StructType:
        if snapshot.schema is not None:
            return StructType.fromJson(snapshot.schema)
        if self.schema is None:
            raise FileNotFoundError(f"there is no table at {self._home.path}")
        return self.schema

    def _conform(self, df: DataFrame) -> DataFrame:
        return (
            df if self.schema is None else df.select(*self.schema.names).to(self.schema)
        )

    def _write(self, df: DataFrame) -> str:
        folder = f"{self._home.path}/data/{uuid.uuid4().hex}"
        writer_without_success_marker(df).parquet(folder)
        return folder

    def _publish(
        self,
        parent: Snapshot,
        folders: Mapping[int, str],
        schema: StructType,
        notes: Mapping[str, Any],
    ) -> None:
        snapshot = Snapshot(
            parent.version + 1, folders, {**parent.notes, **notes}, schema.jsonValue()
        )
        self._home.publish_text(
            _manifest_path(snapshot.version), json.dumps(asdict(snapshot))
        )
        self._register(snapshot)

    def _register(self, snapshot: Snapshot) -> None:
        if self.name is None:
            return
        partition_dirs = snapshot.folders_but([UNPARTITIONED])
        unpartitioned_dir = snapshot.folders.get(UNPARTITIONED)
        column = self.partition_column
        is_visible = self._shows_partitions
        layout = (
            Partitions(column, is_visible, partition_dirs, unpartitioned_dir)
            if column
            else unpartitioned_dir
        )
        entry = CatalogEntry(self.spark, self.name, self._home.path)
        entry.show(self._schema_in(snapshot), layout, snapshot.version)


def _manifest_path(version: int) -> str:
    return f"snapshots/{version:09d}.json"
