"""Load CSV files into a table using schema inference."""

from collections import Counter
from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from costloom.errors import SourceFilesNotFoundError
from costloom.functions.csv_text import (
    find_common_type,
    infer_narrowest_type,
    percent_decode,
)
from costloom.functions.values import sql_name
from costloom.schema import INT, STRING, make_schema
from costloom.session import create_local_df, log, union_all
from costloom.sources.csv_files import CsvFiles
from costloom.sources.warehouse import Warehouse

_COLUMNS_SCHEMA = make_schema(
    column_no=INT, table_name=STRING, column_name=STRING, column_type=STRING
)


class LineCounts(NamedTuple):
    """Counts of loaded, blank and malformed lines, excluding headers."""

    loaded: int
    blank: int
    malformed: int


def ingest_table(
    warehouse: Warehouse,
    source_folder: str,
    table_name: str = "claims",
    text_columns: Collection[str] = (),
    percent_encoded: bool = False,
) -> LineCounts:
    """Overwrite a table's data and schema from its CSV files in the source folder.

    Columns are matched by lowercase header name, and blank and malformed lines are skipped.
    ``text_columns`` are exempt from inference, which would read the zip code 01234 as 1234. They
    are decoded if ``percent_encoded`` is set; see ``csv_text.percent_encode``.
    """
    with CsvFiles.from_folder(warehouse.spark, source_folder, table_name) as files:
        column_names = files.column_names()
        if not column_names:
            raise SourceFilesNotFoundError(
                f"no file for table {table_name} in {source_folder} has a header"
            )
        lines_df = files.values(column_names)
        text_column_names = {name.lower() for name in text_columns}
        column_types, line_counts = _infer_types_and_count_lines(
            lines_df, len(column_names)
        )

        def build_column_expr(index: int, name: str) -> str:
            if name not in text_column_names:
                return f"cast(value_{index} AS {column_types[index]})"
            return (
                percent_decode(f"value_{index}")
                if percent_encoded
                else f"value_{index}"
            )

        select_exprs = [
            f"{build_column_expr(index, name)} AS {sql_name(name)}"
            for index, name in enumerate(column_names)
        ]
        warehouse.replace(
            table_name, lines_df.filter("shape = 'record'").selectExpr(*select_exprs)
        )
    if line_counts.malformed:
        log.warning(
            "skipped %d malformed lines of table %s", line_counts.malformed, table_name
        )
    return line_counts


def _infer_types_and_count_lines(
    lines_df: DataFrame, width: int
) -> tuple[list[str], LineCounts]:
    """Infer each column's narrowest common type and count the lines by ``shape``."""
    value_columns = ", ".join(f"value_{index}" for index in range(width))
    explode_expr = f"posexplode_outer(if(shape = 'record', array({value_columns}), NULL)) AS (column_no, value)"
    type_expr = expr(f"if(value IS NULL, NULL, {infer_narrowest_type('value')})")
    types_by_column = [set() for _ in range(width)]
    shape_counts = Counter()
    type_counts_df = (
        lines_df.selectExpr("shape", explode_expr)
        .groupBy("shape", "column_no", type_expr)
        .count()
    )
    for shape, index, inferred_type, count in type_counts_df.collect():
        shape_counts[shape] += count
        if inferred_type:
            types_by_column[index].add(inferred_type)
    line_counts = LineCounts(
        shape_counts["record"] // width,
        shape_counts["blank"],
        shape_counts["malformed"],
    )
    return [
        find_common_type(value_types) for value_types in types_by_column
    ], line_counts


def describe_columns(
    spark: SparkSession, dfs_by_table: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per table column with its type and exact row, null and distinct counts."""
    column_metadata, unpivoted_dfs = [], [
        create_local_df(spark, [], make_schema(column_no=INT, value=STRING))
    ]
    for table_name, df in dfs_by_table.items():
        unpivoted_dfs.append(_cells(df, len(column_metadata)))
        column_metadata += [
            (index, table_name, *column)
            for index, column in enumerate(df.dtypes, len(column_metadata))
        ]
    counts_df = (
        union_all(unpivoted_dfs)
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    profile_df = create_local_df(spark, column_metadata, _COLUMNS_SCHEMA).join(
        broadcast(counts_df), "column_no", "left"
    )
    return profile_df.drop("column_no").fillna(0)


def _cells(df: DataFrame, start_index: int) -> DataFrame:
    """Unpivot to one row per cell, casting each ``value`` to a string that preserves equality."""

    def build_stack_entry(index: int, name: str, type_name: str) -> str:
        normalization_template = {
            "timestamp": "unix_micros({})",
            "double": "{} + 0",
        }.get(type_name, "{}")
        return f"{index}, string({normalization_template.format(sql_name(name))})"

    stack_args = ", ".join(
        build_stack_entry(index, *column)
        for index, column in enumerate(df.dtypes, start_index)
    )
    return df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_no, value)"
    )
