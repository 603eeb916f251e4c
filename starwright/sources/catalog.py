"""Register lakehouse tables in the session catalog so that they can be queried with SQL.

Jobs always resolve tables by path and the catalog only mirrors those paths, so the two cannot
disagree about a merge's base snapshot. An entry switches to the next snapshot in a single
statement, and every other statement is safe to retry after an interruption. All tables created
here are external, so dropping one leaves its files in place.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

_HOME_PROPERTY = "starwright.home"
_VERSION_PROPERTY = "starwright.version"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {_sql_literal(location)}"
    )


def drop_namespace(spark: SparkSession, namespace: str) -> None:
    spark.sql(f"DROP SCHEMA {namespace} CASCADE")


@dataclass(frozen=True)
class Partitions:
    """A table's ``folders`` by partition value, plus any unpartitioned data in ``undivided``."""

    column: str
    is_shown: bool
    folders: Mapping[int, str]
    undivided: str | None


@dataclass(frozen=True)
class CatalogEntry:
    """The catalog entry ``name`` for the table whose snapshots are stored under ``home``."""

    spark: SparkSession
    name: str
    home: str

    def show(self, schema: StructType, data: str | Partitions, version: int) -> None:
        """Point the entry at snapshot ``version``, given as a single path or as partitions."""
        current_version = self._version()
        if current_version == version:
            return
        if isinstance(data, str):
            create_sql = _create_table_sql(self.name, schema, data)
            alter_clause = f"SET LOCATION {_sql_literal(data)}"
            object_type, query = "TABLE", ""
        else:
            query = alter_clause = (
                f"AS {self._register_partitions(schema, data, version)}"
            )
            object_type = "VIEW"
            create_sql = f"CREATE VIEW {self.name}"

        properties = f"TBLPROPERTIES ('{_HOME_PROPERTY}' = {_sql_literal(self.home)}, '{_VERSION_PROPERTY}' = {version})"
        if current_version is None:
            self.spark.sql(f"{create_sql} {properties} {query}")
            return
        self.spark.sql(f"ALTER {object_type} {self.name} {alter_clause}")
        self.spark.sql(f"ALTER {object_type} {self.name} SET {properties}")
        if object_type == "VIEW":
            self._drop_versions_before(current_version)

    def _version(self) -> int | None:
        """Return the last registered snapshot version, or None if the entry does not exist."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get(_HOME_PROPERTY) != self.home:
            raise ValueError(
                f"{self.name} names another table; give the lakehouse its own prefix"
            )
        return int(properties[_VERSION_PROPERTY])

    def _register_partitions(
        self, schema: StructType, partitions: Partitions, version: int
    ) -> str:
        """Register a full snapshot as versioned backing tables and return a query over them.

        Partitions cannot be relocated atomically, so the public entry is a view with this query.
        Unpartitioned data may be a single file, so it gets its own table and a null partition value.
        """
        partition_exprs = {}
        if partitions.undivided:
            table = f"{self.name}__v{version}_undivided"
            self.spark.sql(_create_table_sql(table, schema, partitions.undivided))
            partition_exprs[table] = f"CAST(NULL AS INT) AS {partitions.column}"
        if partitions.folders or not partitions.undivided:
            table = f"{self.name}__v{version}"
            self.spark.sql(
                f"{_create_table_sql(table, schema, self.home)} PARTITIONED BY ({partitions.column} INT)"
            )
            partition_specs = [
                f"PARTITION ({partitions.column} = {value}) LOCATION {_sql_literal(location)}"
                for value, location in partitions.folders.items()
            ]
            if partition_specs:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
                )
            partition_exprs[table] = partitions.column

        columns = [f"`{name}`" for name in schema.names]
        return " UNION ALL ".join(
            f"SELECT {', '.join([*columns, expr] if partitions.is_shown else columns)} FROM {table}"
            for table, expr in partition_exprs.items()
        )

    def _drop_versions_before(self, min_version: int) -> None:
        """Drop backing tables older than ``min_version``, which is retained for in-flight queries."""
        namespace, name = self.name.split(".")
        for row in self.spark.sql(
            f"SHOW TABLES IN {namespace} LIKE '{name}__v*'"
        ).collect():
            version_match = re.fullmatch(
                rf"{name}__v([0-9]+)(_undivided)?", row.tableName
            )
            if version_match and int(version_match[1]) < min_version:
                self.spark.sql(f"DROP TABLE {namespace}.{row.tableName}")


def _create_table_sql(name: str, schema: StructType, location: str) -> str:
    storage_clause = f"USING parquet LOCATION {_sql_literal(location)}"
    return f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) {storage_clause}"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
