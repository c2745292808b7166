"""Read CSV files with differing headers, without limiting each file to a single task.

Files come from a folder, a stream, or the ``csv_lines`` archive, which stores one row per line.
In each case, header metadata is joined to the distributed lines.
"""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from costloom.errors import SourceFilesNotFoundError, SchemaMismatchError
from costloom.functions.csv_text import fields, parse_header_names
from costloom.functions.values import to_sql_literal
from costloom.operators.sizing import fits_broadcast, ensure_parallelism
from costloom.operators.skew import lookup_join
from costloom.schema import get_source_aliases
from costloom.session import materialize, staged
from costloom.sources import filesystem

ARCHIVED_FILE_KEYS = ("delivery_id", "table_name")
# Exceeding this limit suggests that files lack headers and data rows are being parsed as headers.
_MOST_COLUMNS = 2_000


@dataclass(frozen=True)
class CsvFiles:
    """Parsed CSV lines and the header metadata for each file split.

    ``piece`` lists the key columns that identify a split. ``lines`` has those columns plus
    ``position``, ``line_text``, ``fields`` and ``is_blank``. ``headers`` has one row per split:
    the file's column ``names``, its ``header_line`` number, and ``shift``, the offset that
    converts a position to a line number.
    """

    lines: DataFrame
    headers: DataFrame
    piece: Sequence[str]

    @classmethod
    def from_archive(
        cls, csv_lines: DataFrame, only: DataFrame | None = None
    ) -> "CsvFiles":
        """Load archived files, optionally filtered to the delivery and table pairs in ``only``."""
        headers = (
            read_archived_headers(csv_lines)
            .withColumn("shift", lit(0))
            .drop("line_count")
        )
        if only is not None:
            headers = headers.join(only, list(ARCHIVED_FILE_KEYS), "left_semi")
        lines = ensure_parallelism(csv_lines, "line_no").withColumnRenamed(
            "line_no", "position"
        )
        return cls(_cut(lines), materialize(headers), ARCHIVED_FILE_KEYS)

    @classmethod
    @contextmanager
    def from_text(cls, text: DataFrame) -> Iterator["CsvFiles"]:
        """Parse CSV files from the output of ``read_text``, or from one micro-batch of it.

        The text is read and parsed once, and the fields are staged until the context exits. Raw
        text is stored only for lines with quotes, which cannot be rebuilt from their fields.
        """
        split_keys = [name for name in text.columns if name != "line_text"]
        # Positions are consecutive within a file split.
        parsed_df = _cut(text.withColumn("position", monotonically_increasing_id()))
        quoted_text = when(col("line_text").contains('"'), col("line_text"))
        with staged(parsed_df.withColumn("line_text", quoted_text)) as staged_df:
            original_text = coalesce("line_text", array_join("fields", ",", ""))
            lines = staged_df.withColumn("line_text", original_text)
            yield cls(lines, materialize(_split_headers(lines, split_keys)), split_keys)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, table_name: str
    ) -> AbstractContextManager["CsvFiles"]:
        """Load a table's files from a folder; see ``table_paths`` for the supported layouts."""
        paths = table_paths(spark, folder, table_name)
        if not paths:
            raise SourceFilesNotFoundError(
                f"{folder} holds no files for table {table_name}"
            )
        return cls.from_text(read_text(spark.read, paths))

    def column_names(self) -> list[str]:
        """Return the distinct column names across all headers, ordered by earliest position."""
        positions = self.headers.select(
            posexplode("names").alias("place", "name")
        ).dropna()
        min_positions = (
            positions.groupBy("name")
            .agg(F.min("place").alias("place"))
            .take(_MOST_COLUMNS + 1)
        )
        if len(min_positions) > _MOST_COLUMNS:
            raise SchemaMismatchError(
                f"over {_MOST_COLUMNS} column names: do files lack a header?"
            )
        return [
            name for _, name in sorted((row.place, row.name) for row in min_positions)
        ]

    def values(self, names: Sequence[str]) -> DataFrame:
        """Return the lines after each header, with column ``names[i]`` extracted as ``value_<i>``.

        ``shape`` is ``blank``, ``malformed`` or ``record``. Columns missing from a header are
        null. If a header has duplicate names, the first occurrence is used.
        """
        index_exprs = [
            f"int(array_position(names, {to_sql_literal(name)})) - 1 AS place_{i}"
            for i, name in enumerate(names)
        ]
        layouts = self.headers.selectExpr(
            *self.piece, "header_line", "shift", "size(names) AS width", *index_exprs
        )
        if fits_broadcast(layouts):
            lines = self.lines.join(broadcast(layouts), list(self.piece))
        else:
            lines = lookup_join(self.lines, layouts, self.piece, "inner")
        shape_expr = """CASE
            WHEN is_blank THEN 'blank'
            WHEN array_size(fields) = width THEN 'record'
            ELSE 'malformed'
        END"""
        value_exprs = [
            f"get(fields, place_{i}) AS value_{i}" for i in range(len(names))
        ]
        return (
            lines.filter("position + shift > header_line")
            .selectExpr("*", "position + shift AS line_no")
            .selectExpr(
                *self.piece,
                "line_no",
                "line_text",
                f"{shape_expr} AS shape",
                *value_exprs,
            )
        )


def _cut(lines: DataFrame) -> DataFrame:
    # The generator blocks predicate pushdown, which would otherwise parse each line twice.
    fields_expr = f"explode(array({fields('line_text')})) AS fields"
    return lines.selectExpr("*", "trim(line_text) = '' AS is_blank", fields_expr)


def _split_headers(lines: DataFrame, split_keys: Sequence[str]) -> DataFrame:
    """Return header metadata for each file split.

    Headers are located by position alone, which avoids sorting or shuffling the line text.
    """
    splits = lines.groupBy(*split_keys).agg(
        count("*").alias("line_count"), F.min("position").alias("position")
    )
    file_window = Window.partitionBy("file").orderBy("split_start")
    line_offset = F.sum("line_count").over(file_window) - col("line_count")
    splits = materialize(splits.withColumn("shift", line_offset - col("position") + 1))
    positions = splits.filter("split_start = 0").select("position")
    positions = broadcast(positions) if fits_broadcast(positions) else positions
    headers = lines.filter("split_start = 0").join(positions, "position", "left_semi")
    names = headers.selectExpr("file", f"{parse_header_names('fields')} AS names")
    return splits.join(names, "file").selectExpr(
        *split_keys, "names", "1 AS header_line", "shift"
    )


def read_archived_headers(csv_lines: DataFrame) -> DataFrame:
    """Return one row per archived file: ``names``, ``header_line`` and the data ``line_count``.

    Header line numbers are computed first so that the scan for their text can skip later lines.
    """
    files = csv_lines.groupBy(*ARCHIVED_FILE_KEYS).agg(
        F.min("line_no").alias("line_no"), (count("*") - 1).alias("line_count")
    )
    header_candidates = csv_lines.filter(
        col("line_no") <= files.agg(F.max("line_no")).scalar()
    )
    return files.join(header_candidates, [*ARCHIVED_FILE_KEYS, "line_no"]).selectExpr(
        *ARCHIVED_FILE_KEYS,
        f"{parse_header_names(fields('line_text'))} AS names",
        "line_no AS header_line",
        "line_count",
    )


def read_text(
    reader: DataFrameReader | DataStreamReader, path: str | list[str]
) -> DataFrame:
    """Recursively read the lines of all files at a path, stripping LF or CRLF line endings."""
    text_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split_start",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def list_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """List every ``file`` that ``read_text`` would read, without opening any of them."""
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.selectExpr("_metadata.file_path AS file")


def unpacked_path(folder: str, table_name: str) -> str:
    """Return the partition directory where ``unpack_archive`` writes a table's files."""
    return f"{folder}/table_name={table_name}"


def table_paths(spark: SparkSession, folder: str, table_name: str) -> list[str]:
    """Return the existing ``<table>.csv``, ``<table>`` and ``table_name=<table>`` paths.

    Every alias of the table is checked under ``folder``.
    """
    paths = [
        path
        for alias in get_source_aliases(table_name)
        for path in (
            f"{folder}/{alias}.csv",
            f"{folder}/{alias}",
            unpacked_path(folder, alias),
        )
    ]
    return [path for path in paths if filesystem.exists(spark, path)]


def unpack_archive(
    csv_lines: DataFrame, folder: str, lines_per_part: int = 250_000
) -> None:
    """Append the archived files to a folder as ``table_name=<table>/delivery_id=<id>/part=<n>``.

    Large files are split into parts that are written in parallel, each with a copy of the header.
    """
    partition_cols = ["table_name", "delivery_id", "part"]
    lines = csv_lines.withColumn("part", expr(f"line_no div {lines_per_part}"))
    file_window = Window.partitionBy(*ARCHIVED_FILE_KEYS)
    repeated_headers = (
        lines.groupBy(*partition_cols)
        .agg(F.min(struct("line_no", "line_text")).alias("first_line"))
        .withColumn("header", F.min("first_line").over(file_window))
        .filter("first_line.line_no > header.line_no")
        .select(*partition_cols, "header.*")
    )
    (
        lines.unionByName(repeated_headers)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line_text")
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
        .text(folder, lineSep="\r\n")
    )
