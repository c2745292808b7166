"""Read-only collections of named tables, the only input most jobs need."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from costloom.errors import SchemaMismatchError
from costloom.functions.utc import to_utc_datetime
from costloom.functions.values import sql_name
from costloom.schema import TABLE_SCHEMAS, get_source_aliases
from costloom.sources import filesystem


class Tables(Protocol):
    """Read access to tables by name: a ``ParquetFolder``, a ``Warehouse``, or a view of either."""

    @property
    def spark(self) -> SparkSession: ...

    def exists(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...


@dataclass(frozen=True)
class ParquetFolder:
    """A folder that stores each table as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def exists(self, name: str) -> bool:
        return filesystem.exists(self.spark, self._path(name))

    def read(self, name: str) -> DataFrame:
        """Read a table, using its declared schema if available to avoid a schema inference job."""
        reader = self.spark.read
        if name in TABLE_SCHEMAS:
            reader = reader.schema(TABLE_SCHEMAS[name])
        return reader.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


@dataclass(frozen=True)
class LoadWindowView:
    """A view of the patient source tables filtered to ``since <= loaded_at < before``."""

    tables: Tables
    since: date | None = None
    before: date | None = None

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def exists(self, name: str) -> bool:
        return self.tables.exists(name)

    def read(self, name: str) -> DataFrame:
        df = self.tables.read(name)
        if "loaded_at" not in map(str.lower, df.columns):
            raise SchemaMismatchError(
                f"table {name} has no loaded_at: it was replaced whole rather than appended to"
            )
        if self.since is not None:
            df = df.filter(col("loaded_at") >= to_utc_datetime(self.since))
        if self.before is not None:
            df = df.filter(col("loaded_at") < to_utc_datetime(self.before))
        return df


def resolve_table_name(tables: Tables, name: str) -> str:
    """Return the first alias of a source that exists in ``tables``, defaulting to ``name``."""
    aliases = get_source_aliases(name)
    return name if len(aliases) == 1 else next(filter(tables.exists, aliases), name)


def read_with_declared_schema(tables: Tables, name: str, *columns: str) -> DataFrame:
    """Read the given columns (all by default) with their declared names and types.

    In tables loaded with schema inference, a column may differ in case, be stored as a string or
    be missing. Missing columns and values that cannot be cast are read as null.
    """
    df = tables.read(resolve_table_name(tables, name))
    schema = TABLE_SCHEMAS[name]
    source_columns = {column.lower(): sql_name(column) for column in df.columns}
    column_types = {
        column: schema[column].dataType for column in columns or schema.names
    }
    return df.selectExpr(
        *[
            f"try_cast({source_columns.get(column, 'NULL')} AS {dtype.simpleString()}) AS {column}"
            for column, dtype in column_types.items()
        ]
    )
