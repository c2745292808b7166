"""Validate CSV files against their declared schemas and load the valid rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, expr, lit, when

from costloom.errors import SchemaMismatchError
from costloom.functions.csv_text import try_cast
from costloom.schema import CSV_SCHEMAS
from costloom.session import run_concurrently, staged
from costloom.sources.csv_files import (
    ARCHIVED_FILE_KEYS,
    CsvFiles,
    read_archived_headers,
)
from costloom.sources.warehouse import Warehouse

SOURCES = tuple(CSV_SCHEMAS)
REJECTED_LINES_TABLE = "rejected_lines"

# SQL predicates for filtering validated lines.
REJECTED_PREDICATE = "verdict NOT IN ('accepted', 'blank')"
_ACCEPTED_PREDICATE = "verdict = 'accepted'"


@dataclass(frozen=True)
class CheckedLines:
    """Validated CSV lines, excluding headers, with their typed values and a ``verdict``.

    The verdict is ``accepted``, ``blank``, or a rejection reason such as ``malformed`` or
    ``bad_value``. The ``origin`` columns identify each line's source file.
    """

    rows: DataFrame
    origin: Sequence[str]

    def rejecting(self, condition: Column, reason: str) -> "CheckedLines":
        """Return a copy that rejects accepted lines matching ``condition`` with ``reason``."""
        verdict = when(expr(_ACCEPTED_PREDICATE) & condition, reason).otherwise(
            col("verdict")
        )
        return CheckedLines(self.rows.withColumn("verdict", verdict), self.origin)

    @contextmanager
    def parsed_once(self) -> Iterator["CheckedLines"]:
        """Stage the parsed lines for reuse in the block; only rejected lines keep raw text."""
        rejected_text = when(expr(REJECTED_PREDICATE), col("line_text"))
        with staged(self.rows.withColumn("line_text", rejected_text)) as staged_df:
            yield CheckedLines(staged_df, self.origin)

    def accepted(self, table_name: str) -> DataFrame:
        """Return a table's accepted lines as typed rows, with their source file and line number."""
        table_lines_df = self.rows.filter(col("table_name") == table_name)
        accepted_expr = _filter_without_pushdown(
            _ACCEPTED_PREDICATE, ", ".join(CSV_SCHEMAS[table_name].names)
        )
        return table_lines_df.selectExpr(*self.origin, "line_no", accepted_expr)

    def rejected(self) -> DataFrame:
        """Return the raw rejected lines with their ``reason`` and first ``bad_column``."""
        rejected_expr = _filter_without_pushdown(
            REJECTED_PREDICATE, "verdict AS reason, bad_column, line_text"
        )
        return self.rows.selectExpr(
            *self.origin, "table_name", "line_no", rejected_expr
        )


def _filter_without_pushdown(condition: str, columns: str) -> str:
    """Build a generator expression that filters rows without predicate pushdown.

    A regular filter would be pushed below the validation checks and repeat them for every column.
    """
    return f"inline(CASE WHEN {condition} THEN array(struct({columns})) END)"


def validate_lines(files: CsvFiles, table_name: str | None = None) -> CheckedLines:
    """Validate one table's files, or the archived files of all six sources in a single pass.

    Extra columns are ignored and missing columns are null; neither causes a line to be rejected.
    """
    schemas = {table_name: CSV_SCHEMAS[table_name]} if table_name else CSV_SCHEMAS
    column_types = {
        field.name: field.dataType.simpleString()
        for schema in schemas.values()
        for field in schema
    }
    raw_columns = {name: f"value_{i}" for i, name in enumerate(column_types)}

    def find_first_invalid_column(column_names: list[str]) -> str:
        branches = [
            f"WHEN {name} IS NULL AND {raw_columns[name]} IS NOT NULL THEN '{name}'"
            for name in column_names
            if column_types[name] != "string"
        ]
        return f"CASE {' '.join(branches)} END"

    table_branches = [
        f"WHEN '{name}' THEN {find_first_invalid_column(schema.names)}"
        for name, schema in schemas.items()
    ]
    bad_column_expr = (
        f"if(shape = 'record', CASE table_name {' '.join(table_branches)} END, NULL)"
    )
    verdict_expr = (
        "if(shape = 'record', if(bad_column IS NULL, 'accepted', 'bad_value'), shape)"
    )

    lines_df = files.values(list(column_types))
    if table_name:
        lines_df = lines_df.withColumn("table_name", lit(table_name))
    lineage_columns = files.piece[:1]
    validated_df = (
        lines_df.selectExpr(
            "*",
            *[
                f"{try_cast(raw_columns[name], column_types[name])} AS {name}"
                for name in column_types
            ],
        )
        .selectExpr("*", f"{bad_column_expr} AS bad_column")
        .selectExpr("*", f"{verdict_expr} AS verdict")
        .selectExpr(
            *lineage_columns,
            "table_name",
            "line_no",
            "verdict",
            "bad_column",
            "line_text",
            *column_types,
        )
    )
    return CheckedLines(validated_df, lineage_columns)


def filter_archived_lines(
    csv_lines_df: DataFrame, table_name: str | None = None
) -> DataFrame:
    """Filter archived lines to one source table, or to all six by default."""
    return csv_lines_df.filter(
        col("table_name").isin([table_name] if table_name else [*SOURCES])
    )


def validate_archive(
    csv_lines_df: DataFrame, table_name: str | None = None
) -> CheckedLines:
    """Validate the archived files of one source table, or of all six by default."""
    return validate_lines(
        CsvFiles.from_archive(filter_archived_lines(csv_lines_df, table_name)),
        table_name,
    )


def quarantine_table_name(table_name: str) -> str:
    """Return the name of the quarantine table that holds a table's rejected records."""
    return f"{table_name}_quarantine"


def load_validated_lines(
    warehouse: Warehouse, validated_lines: CheckedLines, table_name: str
) -> None:
    """Overwrite a table with its accepted lines and its quarantine table with the rejected ones."""
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.replace(
                quarantine_table_name(table_name), validated_lines.rejected()
            ),
            lambda: warehouse.replace(table_name, validated_lines.accepted(table_name)),
        ],
    )


def ingest_declared(
    warehouse: Warehouse, source_folder: str, table_name: str = "claims"
) -> None:
    """Overwrite a source table from CSV using its declared schema, quarantining invalid lines."""
    if table_name not in CSV_SCHEMAS:
        raise SchemaMismatchError(
            f"no schema is declared for {table_name}, only for {SOURCES}"
        )
    with CsvFiles.from_folder(warehouse.spark, source_folder, table_name) as files:
        load_validated_lines(warehouse, validate_lines(files, table_name), table_name)


def quarantine_rejected(warehouse: Warehouse, csv_lines_df: DataFrame) -> None:
    """Overwrite the table of rejected lines from all sources, partitioned by source table."""
    warehouse.replace_divided(
        REJECTED_LINES_TABLE, validate_archive(csv_lines_df).rejected(), "table_name"
    )


def detect_header_drift(csv_lines_df: DataFrame) -> DataFrame:
    """Report each file's missing, extra and reordered columns relative to its declared schema."""
    declared_columns = create_map(
        *[
            lit(entry)
            for name, schema in CSV_SCHEMAS.items()
            for entry in (name, schema.names)
        ]
    )
    headers_df = read_archived_headers(filter_archived_lines(csv_lines_df))
    return headers_df.withColumn(
        "declared", declared_columns[col("table_name")]
    ).selectExpr(
        *ARCHIVED_FILE_KEYS,
        "array_join(sort_array(array_except(declared, names)), ',') AS missing_columns",
        "array_join(sort_array(array_except(names, declared)), ',') AS extra_columns",
        "array_intersect(names, declared) != array_intersect(declared, names) AS reordered",
        "line_count",
    )
