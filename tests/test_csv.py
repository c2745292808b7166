"""All CSV content in these tests is synthetic, and the malformed lines are intentional."""

from datetime import date
from itertools import product

import pytest

from costloom.errors import SourceFilesNotFoundError, SchemaMismatchError
from costloom.functions.csv_text import fields, infer_narrowest_type
from costloom.ingest.declared import validate_archive, ingest_declared
from costloom.ingest.inferred import LineCounts, ingest_table
from costloom.schema import STRING, TABLE_SCHEMAS, make_schema
from costloom.session import create_local_df
from costloom.sources import csv_files
from costloom.sources.csv_files import CsvFiles, unpack_archive
from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    settings,
    utc,
)


def make_csv_lines_df(spark, lines, table="claims"):
    rows = [(1, table, line_no, line) for line_no, line in enumerate(lines, 1)]
    return create_local_df(spark, rows, TABLE_SCHEMAS["csv_lines"])


def test_field_parsing_follows_delivery_format(spark):
    long_text = 'a,"' * 20_000
    cases = {
        "x,y": ("record", "x", "y"),
        ',""': ("record", None, None),
        " x , y ": ("record", " x ", " y "),
        '"a,b","say ""hi"""': ("record", "a,b", 'say "hi"'),
        '5" nail, "y"': ("record", '5" nail', ' "y"'),
        '"""",\\': ("record", '"', "\\"),
        '"' + long_text.replace('"', '""') + '",é': ("record", long_text, "é"),
        "": ("blank",),
        "   ": ("blank",),
        "\t": ("malformed",),
        "x,y,": ("malformed",),
        'x,"open': ("malformed",),
        'x,"open""': ("malformed",),
        '"closed"early,y': ("malformed",),
    }
    values_df = CsvFiles.from_archive(make_csv_lines_df(spark, ["A,b", *cases])).values(
        ["a", "b"]
    )
    parsed_rows = (
        values_df.orderBy("line_no").select("shape", "value_0", "value_1").collect()
    )
    for row, expected in zip(parsed_rows, cases.values(), strict=True):
        assert row[: len(expected)] == expected


def test_field_parsing_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in product('a", ', repeat=length)
    ]
    parsed_df = create_local_df(spark, zip(lines), make_schema(line=STRING)).selectExpr(
        "line", fields("line")
    )
    assert dict(parsed_df.collect()) == {
        line: brute_force.parse_csv_line(line) for line in lines
    }


def test_infers_narrowest_type_for_boundary_values(spark):
    cases = {
        "int": ["2147483647", "-2147483648", "+0", "0000000000000000000000007"],
        "bigint": ["2147483648", "-2147483649", "9223372036854775807"],
        "double": ["9223372036854775808", "1.0", "-0.50"],
        "date": ["2024-02-29", "0001-01-01"],
        "timestamp": ["2024-02-29T23:59:59Z"],
        "boolean": ["true", "false"],
        "string": [
            "1e3",
            "True",
            "2023-02-29",
            "2023-02-29T00:00:00Z",
            "2024-02-29T24:00:00Z",
        ],
    }
    expected = {
        value: type_name for type_name, values in cases.items() for value in values
    }
    values_df = create_local_df(spark, zip(expected), make_schema(value=STRING))
    assert (
        dict(values_df.selectExpr("value", infer_narrowest_type("value")).collect())
        == expected
    )


def test_reports_first_invalid_column_in_declared_order(spark):
    lines = [
        "amount,CLAIM_ID,amount,extra",
        "$1,n/a,1,x",
        "$1,1,1,x",
        "1,1,$1,x",
        ",,,",
    ]
    rejected_df = validate_archive(make_csv_lines_df(spark, lines)).rejected()
    assert collect_sorted_rows(rejected_df.select("line_no", "bad_column")) == [
        (2, "claim_id"),
        (3, "amount"),
    ]


def test_types_are_inferred_from_all_files(warehouse, tmp_path):
    (tmp_path / "claims").mkdir()
    (tmp_path / "claims" / "1.csv").write_bytes(
        b"Zip,Big,Mixed,Day,At,Flag,Odd,Void\r\n"
        b"01234,1,3,2024-02-29,2024-03-09T14:05:00Z,true,1,\r\n"
    )
    (tmp_path / "claims" / "2.csv").write_text(
        "ODD,MIXED,BIG\n1e3,-0.5,3000000000\nshort\n"
    )
    assert ingest_table(warehouse, str(tmp_path)) == LineCounts(
        loaded=2, blank=0, malformed=1
    )
    stored_df = warehouse.read("claims")
    assert dict(stored_df.dtypes) == {
        "zip": "int",
        "big": "bigint",
        "mixed": "double",
        "day": "date",
        "at": "timestamp",
        "flag": "boolean",
        "odd": "string",
        "void": "string",
    }
    assert_same_rows(
        stored_df.select("zip", "mixed", "day", "at"),
        [
            (1234, 3.0, date(2024, 2, 29), utc("2024-03-09T14:05")),
            (None, -0.5, None, None),
        ],
    )


def test_second_load_replaces_rows_and_schema(warehouse, tmp_path):
    csv_path = tmp_path / "patients.csv"
    csv_path.write_text("id,old\n1,x\n")
    ingest_table(warehouse, str(tmp_path), "patients")
    csv_path.write_text("zip\n01234\n")
    ingest_table(warehouse, str(tmp_path), "patients", text_columns=["zip"])
    assert collect_sorted_rows(warehouse.read("patients")) == [("01234",)]


def test_ingests_directory_with_declared_schema(warehouse, tmp_path):
    (tmp_path / "patients.csv").write_text(
        "Zip,Id,BirthDate\n01234,a,\n\n1,b,1987-02-30\nshort\n"
    )
    for _ in range(2):
        ingest_declared(warehouse, str(tmp_path), "patients")
    assert collect_sorted_rows(
        warehouse.read("patients").select("id", "zip", "race")
    ) == [("a", "01234", None)]
    quarantined_df = warehouse.read("patients_quarantine").select(
        "line_no", "reason", "bad_column"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (4, "bad_value", "birthdate"),
        (5, "malformed", None),
    ]


def test_lines_are_parsed_once_without_redundant_text_or_sorting(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "claims.csv").write_text('a,b\n1,\n \n"2",x\n')
    plans = []
    original_materialize = csv_files.materialize

    def materialize_spy(df):
        plans.append(get_executed_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(csv_files, "materialize", materialize_spy)
    with CsvFiles.from_folder(spark, str(tmp_path), "claims") as files:
        plans.append(get_executed_plan(files.values(["a"])))
        stored_df = spark.read.parquet(*files.lines.inputFiles())
        assert collect_sorted_rows(stored_df.select("line_text").dropna()) == [
            ('"2",x',)
        ]
        assert_same_rows(
            files.values([]).select("line_text"), zip(["1,", " ", '"2",x'])
        )
    assert not any(
        operator in "".join(plans)
        for operator in ("SortAggregate", "split(", "FileScan text")
    )


def test_rejects_headerless_files_that_exceed_column_limit(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "_MOST_COLUMNS", 5)
    (tmp_path / "claims").mkdir()
    for i in range(3):
        (tmp_path / "claims" / f"{i}.csv").write_text(f"{i},p{i}\n")
    with pytest.raises(SchemaMismatchError, match="lack a header"):
        ingest_table(warehouse, str(tmp_path))


def test_raises_when_table_has_no_source_files(warehouse, tmp_path):
    with pytest.raises(SourceFilesNotFoundError, match="claims"):
        ingest_table(warehouse, str(tmp_path))


@pytest.mark.usefixtures("as_if_huge")
def test_multi_partition_read_preserves_header_and_line_numbers(spark, tmp_path):
    lines = ["a,b", *[f"{line_no},x" for line_no in range(2, 2000)], "a,b"]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    expected = [*[(line_no, str(line_no)) for line_no in range(2, 2000)], (2000, "a")]
    with (
        settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}),
        CsvFiles.from_folder(spark, str(tmp_path), "long") as files,
    ):
        assert files.headers.count() > 10
        assert_same_rows(files.values(["a"]).select("line_no", "value_0"), expected)


def test_large_archived_file_is_unpacked_into_parts_without_data_loss(spark, tmp_path):
    body = [*[f"{i},x" for i in range(50)], "", "ends in,\r", "a,b"]
    unpack_archive(
        make_csv_lines_df(spark, ["a,b", *body]).repartition(4),
        str(tmp_path),
        lines_per_part=10,
    )
    parts = list(tmp_path.glob("table_name=claims/delivery_id=1/part=*/part-*"))
    assert len(parts) == 6
    assert all(part.read_bytes().startswith(b"a,b\r\n") for part in parts)
    with CsvFiles.from_folder(spark, str(tmp_path), "claims") as files:
        assert_same_rows(files.values([]).select("line_text"), zip(body))
