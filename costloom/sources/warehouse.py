"""A database of Parquet tables in the Spark catalog, with crash-safe writes."""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from costloom.errors import JobError, TableNotFoundError, SchemaMismatchError
from costloom.functions.values import sql_name, to_sql_literal
from costloom.session import scratch_folder
from costloom.sources import filesystem

# Each table alternates between two folders (slots); replacements are written to the inactive one.
_FIRST_SLOT, _SECOND_SLOT = "a", "b"
_DEFINITION_FILE = "definition.sql"
# On a schema change, the new table is first created under a staging name with this suffix.
_STAGING_SUFFIX = "__next"


class _TableLayout(NamedTuple):
    slot: str
    partition_columns: list[str]


class Warehouse:
    """The tables of one catalog database, stored under a single root folder.

    These are regular external tables, queryable as ``<database>.<name>``. Each supports one writer
    at a time. Tables in the database that are stored elsewhere are read-only. The default database
    name is derived from the folder path to avoid collisions between warehouses.

    Without a metastore, catalog entries are lost when the session ends. In that case a ``durable``
    warehouse persists each table's DDL next to its data so the next session can restore it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        durable: bool = True,
    ):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        digest = hashlib.sha256(self.folder.encode()).hexdigest()
        self.database = database = database or f"costloom_{digest[:12]}"
        is_in_memory_catalog = (
            spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        self._keeps_definitions = durable and is_in_memory_catalog
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {sql_name(database)} LOCATION {to_sql_literal(self.folder)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the session's shared scratch folder."""
        return cls(
            spark, scratch_folder(spark), f"costloom_{uuid.uuid4().hex}", durable=False
        )

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root folder."""
        return "/".join([self.folder, *parts])

    def identifier(self, name: str) -> str:
        """Return the table's database-qualified SQL identifier."""
        return f"{sql_name(self.database)}.{sql_name(name)}"

    def exists(self, name: str) -> bool:
        """Return whether the table exists, recovering its catalog entry if needed."""
        return (
            self._is_listed(name)
            or self._promote_successor(name)
            or self._restore(name)
        )

    def read(self, name: str) -> DataFrame:
        """Read the current table. The DataFrame remains valid after one subsequent ``replace``."""
        self._require(name)
        self.spark.catalog.refreshTable(self.identifier(name))
        return self._table(name)

    def create(
        self,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
        description: str | None = None,
        properties: Mapping[str, str] | None = None,
    ) -> None:
        """Create an empty table if it does not already exist."""
        if self.exists(name):
            return
        clauses = []
        if description:
            clauses.append(f"COMMENT {to_sql_literal(description)}")
        if properties:
            clauses.append(_properties_clause(properties))
        location = self._location(name, _FIRST_SLOT)
        filesystem.make_folder(self.spark, location)
        self._define(name, schema, location, partition_by, clauses)

    def replace(
        self,
        name: str,
        df: DataFrame,
        audit: Callable[[DataFrame], object] | None = None,
    ) -> None:
        """Replace the data and schema of an unpartitioned table with those of ``df``.

        Uses write-audit-publish: data is written to the inactive slot before the table location is
        switched. ``df`` can therefore be derived from the table itself, and the table is unchanged
        if the write fails or ``audit`` raises on the written data.
        """
        old_layout = self._layout(name)
        location = self._free_slot(name, old_layout)
        df.write.mode("overwrite").parquet(location)
        if audit:
            audit(self.spark.read.schema(df.schema).parquet(location))
        if (
            old_layout
            and not old_layout.partition_columns
            and self._table(name).dtypes == df.dtypes
        ):
            self._alter(name, f"SET LOCATION {to_sql_literal(location)}")
        else:
            self._define(name, df.schema, location, replacing=old_layout is not None)

    def replace_divided(self, name: str, df: DataFrame, partition_by: str) -> None:
        """Like ``replace``, but partition the table by the ``partition_by`` column."""
        old_layout = self._layout(name)
        location = self._free_slot(name, old_layout)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(partition_by).parquet(location)
        self._define(
            name, df.schema, location, partition_by, replacing=old_layout is not None
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table, creating it if needed."""
        self._open_for_adding(name, df.schema, None)
        self._insert(name, df, overwrite=False)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        partition_values: Iterable[date | int],
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the others unchanged."""
        location = self._open_for_adding(name, df.schema, partition_by)
        paths = [f"{location}/{partition_by}={value}" for value in partition_values]
        files_before = {path: filesystem.list_names(self.spark, path) for path in paths}
        self._insert(name, df, overwrite=True)
        # Dynamic partition overwrite skips partitions with no new rows, so clear those explicitly.
        for path, files in files_before.items():
            if files and files == filesystem.list_names(self.spark, path):
                df.drop(partition_by).limit(0).write.mode("overwrite").parquet(path)

    def write_partition(
        self, name: str, df: DataFrame, partition_by: str, partition_value: int
    ) -> None:
        """Overwrite a single partition with ``df``, even if ``df`` is empty.

        This acts as an idempotent append: a retry overwrites the previous attempt's output.
        """
        with_partition_df = df.withColumn(
            partition_by, lit(partition_value).cast("bigint")
        )
        location = self._open_for_adding(name, with_partition_df.schema, partition_by)
        df.write.mode("overwrite").parquet(
            f"{location}/{partition_by}={partition_value}"
        )
        self.spark.sql(
            f"ALTER TABLE {self.identifier(name)} "
            f"ADD IF NOT EXISTS PARTITION ({sql_name(partition_by)} = {partition_value})"
        )

    def partitions(self, name: str) -> set[str]:
        """Return the partition values as strings, or an empty set if the table does not exist."""
        if not self.exists(name):
            return set()
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.identifier(name)}"
        ).collect()
        return {row.partition.partition("=")[2] for row in partition_rows}

    def size(self, name: str) -> int:
        """Return the total size of the table's files in bytes."""
        self._require(name)
        return filesystem.size(
            self.spark, self._location(name, self._layout(name).slot)
        )

    def description(self, name: str) -> str | None:
        """Return the table comment."""
        self._require(name)
        return self._describe(name).get("comment")

    def properties(self, name: str) -> dict[str, str]:
        """Return the table properties."""
        self._require(name)
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier(name)}").collect()
        )

    def set_properties(self, name: str, properties: Mapping[str, str]) -> None:
        """Add or update table properties."""
        self._require(name)
        self._alter(name, f"SET {_properties_clause(properties)}")

    def _location(self, name: str, subpath: str) -> str:
        if not (name.isascii() and name.replace("_", "").isalnum()):
            raise ValueError(
                f"a table name has only letters, digits and underscores: {name!r}"
            )
        return self.path(name.lower(), subpath)

    def _table(self, name: str) -> DataFrame:
        return self.spark.table(self.identifier(name))

    def _layout(self, name: str) -> _TableLayout | None:
        """Return a write target's slot and partitioning. Raise if it is outside the warehouse."""
        if not self.exists(name):
            return None
        metadata = self._describe(name)
        for slot in (_FIRST_SLOT, _SECOND_SLOT):
            if _same_path(metadata.get("location", ""), self._location(name, slot)):
                return _TableLayout(slot, metadata.get("partition_columns", []))
        raise JobError(
            f"table {self.database}.{name} lies outside {self.folder} and is left alone"
        )

    def _free_slot(self, name: str, layout: _TableLayout | None) -> str:
        # Keep a new table's first slot empty so ``create`` never picks up a failed write's files.
        uses_second_slot = layout is not None and layout.slot == _SECOND_SLOT
        return self._location(name, _FIRST_SLOT if uses_second_slot else _SECOND_SLOT)

    def _open_for_adding(
        self, name: str, schema: StructType, partition_by: str | None
    ) -> str:
        """Create the table if needed, validate its partitioning, and return its location."""
        self.create(name, schema, partition_by)
        layout = self._layout(name)
        if layout.partition_columns != ([partition_by] if partition_by else []):
            raise SchemaMismatchError(
                f"table {name} is not divided by {partition_by} but by {layout.partition_columns}"
            )
        return self._location(name, layout.slot)

    def _insert(self, name: str, df: DataFrame, overwrite: bool) -> None:
        table = self.identifier(name)
        df.sparkSession.catalog.refreshTable(table)
        ordered_columns = [sql_name(column) for column in self._table(name).columns]
        df.selectExpr(*ordered_columns).write.insertInto(table, overwrite)

    def _describe(self, name: str) -> dict:
        [row] = self.spark.sql(
            f"DESCRIBE EXTENDED {self.identifier(name)} AS JSON"
        ).collect()
        return json.loads(row[0])

    def _define(
        self,
        name: str,
        schema: StructType,
        location: str,
        partition_by: str | None = None,
        clauses: Iterable[str] = (),
        replacing: bool = False,
    ) -> None:
        """Register a table in the catalog. Stage a replacement before dropping the old table."""
        table = self.identifier(name + _STAGING_SUFFIX if replacing else name)
        partition_clause = _partition_clause(partition_by) if partition_by else ""
        if replacing:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
            f"{partition_clause} {' '.join(clauses)} LOCATION {to_sql_literal(location)}"
        )
        if partition_by and filesystem.list_names(self.spark, location):
            self.spark.catalog.recoverPartitions(table)
        if replacing:
            self.spark.sql(f"DROP TABLE {self.identifier(name)}")
            self._promote_successor(name)
        else:
            self._remember(name)

    def _promote_successor(self, name: str) -> bool:
        """Rename the staging table to ``name``. Also recovers from a crash after the drop."""
        staging_name = name + _STAGING_SUFFIX
        if not self._is_listed(staging_name):
            return False
        self.spark.sql(
            f"ALTER TABLE {self.identifier(staging_name)} RENAME TO {self.identifier(name)}"
        )
        self._remember(name)
        return True

    def _is_listed(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.identifier(name))

    def _alter(self, name: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier(name)} {clause}")
        self._remember(name)

    def _remember(self, name: str) -> None:
        if self._keeps_definitions:
            [row] = self.spark.sql(
                f"SHOW CREATE TABLE {self.identifier(name)}"
            ).collect()
            filesystem.write_text(
                self.spark, self._location(name, _DEFINITION_FILE), row[0]
            )

    def _require(self, name: str) -> None:
        if not self.exists(name):
            raise TableNotFoundError(f"there is no table {name} in {self.folder}")

    def _restore(self, name: str) -> bool:
        if not self._keeps_definitions:
            return False
        ddl = filesystem.read_text(self.spark, self._location(name, _DEFINITION_FILE))
        if ddl is None:
            return False
        # The table may have been created under another database name.
        ddl_body = ddl[ddl.index("(") :]
        self.spark.sql(f"CREATE TABLE {self.identifier(name)} {ddl_body}")
        if self._describe(name).get("partition_columns"):
            self.spark.catalog.recoverPartitions(self.identifier(name))
        return True


def _same_path(left: str, right: str) -> bool:
    return urlsplit(unquote(left)) == urlsplit(unquote(right))


def _partition_clause(column: str) -> str:
    return f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({sql_name(column)})"


def _properties_clause(properties: Mapping[str, str]) -> str:
    pairs = ", ".join(
        f"{to_sql_literal(key)} = {to_sql_literal(value)}"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({pairs})"
