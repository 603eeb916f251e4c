"""Lakehouse layout: the storage location and catalog name of each table."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starwright import schemas
from starwright.operators.star import Star
from starwright.schemas import DATE, DIMENSIONS, Dimension
from starwright.sources import catalog, inputs
from starwright.sources.buckets import BucketedTable
from starwright.sources.scratch import get_checkpoint_dir
from starwright.sources.snapshots import Table
from starwright.sources.storage import Folder

log = logging.getLogger(__name__)

# Layers whose tables are registered in the catalog. The others are internal to the load.
CATALOG_LAYERS = ("silver", "gold", "quarantine")
LAYERS = ("source", "bronze", *CATALOG_LAYERS)

# With one date per bucket, a daily run is append-only and a correction rewrites only its date.
DATES_PER_BUCKET = 1
MEMBERS_PER_BUCKET = 25_000
MAX_MEMBERS_PER_BUCKET = 1_000_000


class Lakehouse:
    """All tables under one ``root`` directory, named ``<prefix><layer>.<table>`` in the catalog.

    Opening a lakehouse creates its namespaces idempotently. All state is stored under ``root``, so
    a new session resumes where an earlier one stopped. Bucket widths apply only to fact and
    dimension tables that have not been written yet. By default, a dimension's width is derived
    from the size of its initial load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        dates_per_bucket: int = DATES_PER_BUCKET,
        members_per_bucket: int | None = None,
    ) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_]*", prefix):
            raise ValueError(
                f"a namespace prefix has only letters, digits and _, not {prefix!r}"
            )
        self.spark = spark
        self.root = Folder(spark, root).path
        self.prefix = prefix
        self._dates_per_bucket = dates_per_bucket
        self._members_per_bucket = members_per_bucket
        for layer in CATALOG_LAYERS:
            # Dropping a namespace deletes its directory, so keep it separate from the table data.
            catalog.create_namespace(
                spark, f"{prefix}{layer}", f"{self.root}/namespaces/{layer}"
            )

    @classmethod
    @contextmanager
    def trial(
        cls, spark: SparkSession, dates_per_bucket: int = 16
    ) -> Iterator[Lakehouse]:
        """Yield an empty temporary lakehouse in the checkpoint directory; drop its namespaces on exit.

        Its files are kept until the application ends, so DataFrames read from it stay usable.
        Buckets are wide because it usually loads many dates at once and receives no corrections.
        """
        root = Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder("trial")
        lake = cls(spark, root, f"trial_{uuid.uuid4().hex[:12]}_", dates_per_bucket)
        try:
            yield lake
        finally:
            for layer in CATALOG_LAYERS:
                catalog.drop_namespace(spark, f"{lake.prefix}{layer}")

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType | None = None,
        partition_column: str | None = None,
    ) -> Table:
        return Table(
            self.spark,
            f"{self.root}/{layer}/{name}",
            schema,
            name=f"{self.prefix}{layer}.{name}" if layer in CATALOG_LAYERS else None,
            partition_column=partition_column,
        )

    def fact_table(self, name: str, schema: StructType) -> BucketedTable:
        """Return a fact table bucketed by date key, a grain column, so merges scan only their dates."""
        return BucketedTable(
            self.spark,
            f"{self.root}/gold/{name}",
            schema,
            name=f"{self.prefix}gold.{name}",
            key=DATE.key,
            unit="date",
            width=self._dates_per_bucket,
            shows_partitions=True,
        )

    def dimension_table(self, name: str, schema: StructType, key: str) -> BucketedTable:
        configured_width = self._members_per_bucket
        return BucketedTable(
            self.spark,
            f"{self.root}/gold/{name}",
            schema,
            name=f"{self.prefix}gold.{name}",
            key=key,
            unit="member",
            width=MEMBERS_PER_BUCKET if configured_width is None else configured_width,
            shows_partitions=False,
            max_width=configured_width or MAX_MEMBERS_PER_BUCKET,
        )

    @cached_property
    def source(self) -> Table:
        """The typed rows of the loaded files, in several partitions per load."""
        return self.table("source", "source_data", schemas.LOADED_SOURCE_SCHEMA, "part")

    @cached_property
    def deliveries(self) -> Table:
        """The ledger of all received deliveries and their statuses."""
        return self.table("source", "deliveries", schemas.LEDGER_SCHEMA)

    @cached_property
    def marks(self) -> Table:
        """The watermark table, with one high watermark per source."""
        return self.table("source", "watermark_table", schemas.WATERMARKS_SCHEMA)

    @cached_property
    def bronze(self) -> Table:
        """The extracted rows with their lineage, one partition per batch or restatement."""
        return self.table("bronze", "results", schemas.BRONZE_SCHEMA, "batch")

    @cached_property
    def silver(self) -> Table:
        """Bronze rows with BMI and country columns, one partition per batch."""
        return self.table("silver", "results", schemas.SILVER_SCHEMA, "batch")

    @cached_property
    def fact(self) -> BucketedTable:
        """The fact table, with one medal value per entry, range-partitioned by date key."""
        return self.fact_table("fact_results", schemas.FACT_SCHEMA)

    def dimension(self, dimension: Dimension) -> BucketedTable:
        """Return a dimension's table: one row per member, range-partitioned by surrogate key."""
        return self.dimension_table(dimension.table, dimension.schema, dimension.key)

    def star(self) -> Star:
        return Star(
            fact=self.fact.read, dimension=lambda dim: self.dimension(dim).read()
        )

    def core_tables(self) -> list[Table]:
        """Return the tables written by file ingestion and the warehouse run."""
        upstream = [self.source, self.deliveries, self.marks, self.bronze, self.silver]
        return [*upstream, *map(self.dimension, DIMENSIONS), self.fact]

    def obsolete_folders(self) -> list[str]:
        """List the data directories not referenced by any table's current snapshot.

        This includes directories that a running job is writing or still reading, so a retention job
        should expire only those that have been listed for longer than the maximum job duration.
        """
        root = Folder(self.spark, self.root)
        return [
            folder
            for layer in filter(root.has, LAYERS)
            for name in sorted(root.names_in(layer))
            for folder in self.table(layer, name).obsolete_folders()
        ]

    def adopt_source(self, data_dir: str) -> None:
        """Import the source table from ``data_dir`` in place."""
        self._adopt(self.source, data_dir, inputs.SOURCE_TABLE)

    def adopt_marks(self, data_dir: str) -> None:
        """Import the watermark table from ``data_dir`` in place."""
        self._adopt(self.marks, data_dir, inputs.WATERMARKS_TABLE)

    def adopt_dimensions(
        self, data_dir: str, dimensions: Iterable[Dimension] = DIMENSIONS
    ) -> None:
        """Import existing dimension tables from ``data_dir`` in place."""
        for dimension in dimensions:
            self._adopt(
                self.dimension(dimension), data_dir, inputs.dimension_table(dimension)
            )

    def adopt_fact(self, data_dir: str) -> None:
        """Import the existing fact table from ``data_dir`` in place."""
        self._adopt(self.fact, data_dir, inputs.FACT_TABLE)

    def adopt_star(self, data_dir: str) -> None:
        """Import the existing fact table and all dimension tables from ``data_dir`` in place."""
        self.adopt_dimensions(data_dir)
        self.adopt_fact(data_dir)

    def adopt_warehouse(self, data_dir: str) -> None:
        """Import the watermarks and full star schema from ``data_dir`` without copying any rows."""
        self.adopt_marks(data_dir)
        self.adopt_star(data_dir)

    def _adopt(self, table: Table, data_dir: str, name: str) -> None:
        """Import a table in place. A missing table starts empty; a missing ``data_dir`` raises."""
        if not Folder(self.spark, data_dir).exists():
            raise FileNotFoundError(f"there is no data folder at {data_dir}")
        try:
            table.adopt(inputs.table_path(data_dir, name))
        except FileNotFoundError:
            log.warning("%s has no table %s, so it starts empty", data_dir, name)
