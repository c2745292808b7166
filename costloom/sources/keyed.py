"""Tables with a primary key constraint that is enforced on every write."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, isnull, when
from pyspark.sql.types import StructType

from costloom.errors import KeyViolationError, SchemaMismatchError
from costloom.functions.values import sql_name
from costloom.operators.ranking import get_latest_rows
from costloom.operators.sizing import broadcast_limit, byte_size
from costloom.session import materialize, staged
from costloom.sources.warehouse import Warehouse

REWRITE_BYTES_SETTING = "spark.costloom.rewriteBytes"
_DEFAULT_REWRITE_BYTES = 128 * 2**20
_PRIMARY_KEY = "primary_key"


class _PendingChanges(NamedTuple):
    rows: DataFrame
    merges: int
    key_bytes: int


class KeySet(NamedTuple):
    """Distinct keys with statistics: first-column min/max, size in bytes and null key count."""

    rows: DataFrame
    low: object
    high: object
    key_bytes: int
    null_keys: int


class KeyedTable:
    """A warehouse table with a fixed schema and a unique, non-null primary key.

    Parquet files are immutable, so small tables are rewritten on each merge (copy-on-write).
    Large tables use merge-on-read: changed rows accumulate in ``<name>_changes`` and are compacted
    into the base table once the cumulative cost of rewriting them is about that of a full rewrite.
    ``read`` and the ``<name>_current`` view always include pending changes.

    A merge evaluates its input more than once, so materialize expensive inputs first.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        primary_key = warehouse.properties(name).get(_PRIMARY_KEY)
        if primary_key is None:
            raise SchemaMismatchError(f"table {name} has no primary key")
        self.warehouse = warehouse
        self.name = name
        self.keys = primary_key.split(",")
        self._changes = f"{name}_changes"

    @classmethod
    def create(
        cls,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        description: str,
    ) -> "KeyedTable":
        """Open the table, creating it with the given key and description if it does not exist."""
        properties = {_PRIMARY_KEY: ",".join(keys)}
        warehouse.create(name, schema, description=description, properties=properties)
        table = cls(warehouse, name)
        if table.keys != list(keys):
            raise SchemaMismatchError(
                f"table {name} has key {table.keys}, not {list(keys)}"
            )
        table._define_view()
        return table

    @classmethod
    def adopt(
        cls, warehouse: Warehouse, name: str, keys: Sequence[str]
    ) -> "KeyedTable":
        """Add a primary key to an existing table after validating its rows against the key."""
        _check_keys(warehouse.read(name), name, keys)
        warehouse.set_properties(name, {_PRIMARY_KEY: ",".join(keys)})
        return cls(warehouse, name)

    def read(self) -> DataFrame:
        """Return the current rows, including pending changes."""
        base_df = self.warehouse.read(self.name)
        pending = self._pending(base_df)
        return (
            self._overlaid(base_df, pending.rows, pending.key_bytes)
            if pending
            else base_df
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows, preserving the key and description. A rejected write has no effect."""
        self._settle(
            self._conformed(df, self.warehouse.read(self.name)), self._check_keys
        )

    def upsert(
        self,
        changes_df: DataFrame,
        key_set: KeySet | None = None,
        replaced: DataFrame | None = None,
    ) -> None:
        """Insert new keys and update existing ones. ``changes_df`` must have one row per key.

        To evaluate it only once, pass its ``key_set``, and ``rows_for(key_set)`` as ``replaced``.
        """
        warehouse = self.warehouse
        base_df = self.warehouse.read(self.name)
        changes_df = self._conformed(changes_df, base_df)
        if key_set and key_set.null_keys:
            raise KeyViolationError(self.name, key_set.null_keys, 0)
        key_bytes = key_set.key_bytes if key_set else self._check_keys(changes_df)
        if key_bytes == 0:
            return
        replaced = changes_df if replaced is None else replaced
        merge_count = 1
        if pending := self._pending(base_df):
            changes_df = self._overlaid(pending.rows, changes_df, key_bytes, replaced)
            replaced = self._overlaid(pending.rows, replaced, key_bytes)
            key_bytes = key_bytes + pending.key_bytes
            merge_count = pending.merges + 1

        table_bytes = warehouse.size(self.name)
        is_small = table_bytes <= int(
            warehouse.spark.conf.get(REWRITE_BYTES_SETTING, str(_DEFAULT_REWRITE_BYTES))
        )
        if is_small or (
            pending
            and pending.merges * warehouse.size(self._changes) / 2 >= table_bytes
        ):
            self._settle(self._overlaid(base_df, changes_df, key_bytes, replaced))
            return
        metadata_sql = f"'{_content_fingerprint(base_df)}' AS version, {merge_count}L AS merges, {key_bytes}L AS key_bytes"
        warehouse.replace(
            self._changes,
            changes_df.selectExpr("*", f"struct({metadata_sql}) AS _notes"),
        )
        self._define_view()

    def keep_newest(self, changes_df: DataFrame, order_by: Sequence[str]) -> None:
        """Keep the latest row per key by ``order_by``, across existing and incoming rows.

        The merge is idempotent and independent of how the changes are ordered or batched.
        """
        current_df = self.read()
        changes_df = self._conformed(changes_df, current_df)
        if not current_df.inputFiles():
            self.overwrite(get_latest_rows(changes_df, self.keys, order_by))
            return
        key_set = self._distinct_keys(changes_df)
        with staged(self.rows_for(key_set)) as matched_df:
            latest_df = get_latest_rows(
                changes_df.unionByName(matched_df), self.keys, order_by
            )
            self.upsert(latest_df, key_set, replaced=matched_df)

    def key_set(self, df: DataFrame) -> KeySet:
        """Compute key statistics. ``df`` must have unique keys and be cheap to re-evaluate."""
        keys_df = df.select(*self.keys)
        first_key = col(self.keys[0])
        [stats] = keys_df.agg(
            F.min(first_key),
            F.max(first_key),
            byte_size(*self.keys),
            count_if(_has_null_key(self.keys)),
        ).collect()
        return KeySet(keys_df, *stats)

    def rows_for(self, lookup_keys: DataFrame | KeySet) -> DataFrame:
        """Return the current rows matching the given keys, skipping files outside the key range."""
        key_set = (
            lookup_keys
            if isinstance(lookup_keys, KeySet)
            else self._distinct_keys(lookup_keys)
        )
        in_range_df = self.read().filter(
            col(self.keys[0]).between(key_set.low, key_set.high)
        )
        return in_range_df.join(
            self._keys_of(key_set.rows, key_set.key_bytes), self.keys, "left_semi"
        )

    def compact(self) -> None:
        """Merge any pending changes into the base table."""
        if self._pending(self.warehouse.read(self.name)):
            self._settle(self.read())

    def _pending(self, base_df: DataFrame) -> _PendingChanges | None:
        """Return the pending changes for this version of the base table, if any."""
        if not self.warehouse.exists(self._changes):
            return None
        changes_df = self.warehouse.read(self._changes)
        metadata = changes_df.select("_notes.*").first()
        if metadata is None or metadata.version != _content_fingerprint(base_df):
            return None
        return _PendingChanges(
            changes_df.drop("_notes"), metadata.merges, metadata.key_bytes
        )

    def _settle(
        self, df: DataFrame, audit: Callable[[DataFrame], object] | None = None
    ) -> None:
        """Rewrite the base table. This invalidates pending changes even if clearing them fails."""
        self.warehouse.replace(self.name, df, audit)
        if self.warehouse.exists(self._changes):
            self.warehouse.replace(
                self._changes, self.warehouse.read(self._changes).limit(0)
            )

    def _overlaid(
        self,
        base_df: DataFrame,
        changes_df: DataFrame,
        key_bytes: int,
        replaced: DataFrame | None = None,
    ) -> DataFrame:
        replaced_keys_df = self._keys_of(
            changes_df if replaced is None else replaced, key_bytes
        )
        return changes_df.unionByName(
            base_df.join(replaced_keys_df, self.keys, "left_anti")
        )

    def _distinct_keys(self, df: DataFrame) -> KeySet:
        return self.key_set(materialize(df.select(*self.keys).distinct()))

    def _keys_of(self, df: DataFrame, key_bytes: int) -> DataFrame:
        keys_df = df.select(*self.keys)
        return (
            broadcast(keys_df)
            if key_bytes <= broadcast_limit(self.warehouse.spark)
            else keys_df
        )

    def _define_view(self) -> None:
        names = self.name, self._changes, f"{self.name}_current"
        base_table, changes_table, view = map(self.warehouse.identifier, names)
        columns = ", ".join(map(sql_name, self.warehouse.read(self.name).columns))
        query = f"SELECT {columns} FROM {base_table}"
        if self.warehouse.exists(self._changes):
            query += f" ANTI JOIN {changes_table} USING ({', '.join(map(sql_name, self.keys))})"
            query += f" UNION ALL SELECT {columns} FROM {changes_table}"
        self.warehouse.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def _conformed(self, source_df: DataFrame, target_df: DataFrame) -> DataFrame:
        actual, expected = (
            sorted((name.lower(), dtype) for name, dtype in df.dtypes)
            for df in (source_df, target_df)
        )
        if actual != expected:
            raise SchemaMismatchError(
                f"table {self.name} has columns {expected}, not {actual}"
            )
        return source_df.select(*target_df.columns)

    def _check_keys(self, df: DataFrame) -> int:
        return _check_keys(df, self.name, self.keys)


def has_primary_key(warehouse: Warehouse, name: str) -> bool:
    """Return whether the table exists and has a primary key."""
    return warehouse.exists(name) and _PRIMARY_KEY in warehouse.properties(name)


def read_current_rows(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a table, including its pending changes if it is a keyed table."""
    return (
        KeyedTable(warehouse, name).read()
        if has_primary_key(warehouse, name)
        else warehouse.read(name)
    )


def compact_table(warehouse: Warehouse, table_name: str) -> None:
    """Merge a keyed table's pending changes into its base table."""
    KeyedTable(warehouse, table_name).compact()


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the null and duplicate keys that violate the primary key constraint.

    ``distinct_rows`` is 1 for exact duplicates and greater than 1 for conflicting records.
    """
    is_null_key = _has_null_key(keys)
    key_counts_df = (
        df.groupBy(*df.columns)
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
    )
    violation_type = when(is_null_key, "null_key").otherwise("repeated_key")
    return key_counts_df.filter(is_null_key | (col("row_count") > 1)).select(
        violation_type.alias("problem"), "*"
    )


def _check_keys(df: DataFrame, name: str, keys: Sequence[str]) -> int:
    """Raise on null or duplicate keys; otherwise return the total key size in bytes."""
    is_null_key = _has_null_key(keys)
    row_count = col("count")
    key_counts_df = df.groupBy(*keys).count()
    [(null_key_rows, duplicate_keys, key_bytes)] = key_counts_df.agg(
        F.sum(when(is_null_key, row_count)),
        count_if(~is_null_key & (row_count > 1)),
        byte_size(*keys),
    ).collect()
    if null_key_rows or duplicate_keys:
        raise KeyViolationError(name, null_key_rows or 0, duplicate_keys)
    return key_bytes


def _content_fingerprint(base_df: DataFrame) -> str:
    """Identify a table version by its first file name, since every write creates new names."""
    return min(base_df.inputFiles(), default="").rpartition("/")[2]


def _has_null_key(keys: Sequence[str]) -> Column:
    return reduce(or_, [isnull(key) for key in keys])
