import uuid

import pytest
from pyspark.errors import SparkRuntimeException

from costloom.errors import JobError, KeyViolationError, SchemaMismatchError
from costloom.features.prepare import prepare_patients
from costloom.features.store import look_up_features
from costloom.schema import EVENT_SOURCES
from costloom.sources.keyed import REWRITE_BYTES_SETTING, KeyedTable
from costloom.sources.warehouse import Warehouse
from tests.support import Stop, collect_sorted_rows, count_written_rows, settings

SCHEMA = "key string, age int, value string"


def make_df(spark, *rows):
    return spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def table(spark, warehouse):
    initial_df = make_df(spark, ("a", 1, "old"), ("b", 5, "old"))
    keyed_table = KeyedTable.create(
        warehouse, "things", initial_df.schema, ["key"], "someone's things"
    )
    keyed_table.overwrite(initial_df)
    return keyed_table


def test_replace_can_read_target_table_and_change_schema(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    for _ in range(3):
        warehouse.replace(
            "numbers", warehouse.read("numbers").selectExpr("id + 1 AS id")
        )
    warehouse.replace(
        "numbers", warehouse.read("numbers").selectExpr("string(id) AS `a.b c`")
    )
    stored_df = spark.sql(f"SELECT `a.b c` FROM {warehouse.identifier('numbers')}")
    assert collect_sorted_rows(stored_df) == [("3",), ("4",), ("5",)]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("numbers", spark.range(2))
    failing_df = spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
    with pytest.raises(SparkRuntimeException):
        warehouse.replace("numbers", failing_df)
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,), (1,)]


def test_crash_between_drop_and_recreate_loses_no_data(spark, warehouse, monkeypatch):
    def crash_after_drop(statement, original_sql=spark.sql):
        result = original_sql(statement)
        if statement == f"DROP TABLE {warehouse.identifier('numbers')}":
            raise Stop
        return result

    warehouse.replace("numbers", spark.range(1))
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(spark, "sql", crash_after_drop)
        warehouse.replace_divided("numbers", make_df(spark, ("a", 1, "new")), "value")
    assert collect_sorted_rows(warehouse.read("numbers")) == [("a", 1, "new")]


def test_warehouses_in_different_folders_are_isolated(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "a")).replace("numbers", spark.range(1))
    assert Warehouse(spark, str(tmp_path / "a")).exists("numbers")
    assert not Warehouse(spark, str(tmp_path / "b")).exists("numbers")


def test_write_partition_overwrites_only_target_partition(spark, warehouse):
    warehouse.write_partition("log", spark.range(2), "batch", 1)
    warehouse.write_partition("log", spark.range(5), "batch", 2)
    warehouse.write_partition("log", spark.range(0), "batch", 2)
    assert collect_sorted_rows(warehouse.read("log")) == [(0, 1), (1, 1)]


def test_replacing_partitioned_table_overwrites_all_partitions(spark, warehouse):
    for keys in (["a", "b"], ["b", "c"], ["d"]):
        warehouse.replace_divided(
            "sets", make_df(spark, *[(key, 1, "x") for key in keys]), "key"
        )
        stored_df = warehouse.read("sets")
        assert collect_sorted_rows(stored_df.select("key")) == list(zip(keys))
        assert {file.split("/")[-2] for file in stored_df.inputFiles()} == {
            f"key={key}" for key in keys
        }


def test_write_partition_rejects_unpartitioned_table(spark, warehouse):
    warehouse.replace("numbers", spark.range(1))
    with pytest.raises(SchemaMismatchError, match="not divided by batch"):
        warehouse.write_partition("numbers", spark.range(5), "batch", 1)
    assert collect_sorted_rows(warehouse.read("numbers")) == [(0,)]


def test_table_located_outside_warehouse_is_read_only(spark, warehouse, tmp_path):
    spark.range(1).write.saveAsTable(warehouse.identifier("theirs"), path=str(tmp_path))
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(JobError, match="lies outside"):
            write("theirs", spark.range(5))
    assert collect_sorted_rows(warehouse.read("theirs")) == [(0,)]


def test_rejected_initial_write_is_not_visible_in_table_created_later(spark, warehouse):
    def fail_validation(_):
        raise JobError

    with pytest.raises(JobError):
        warehouse.replace("numbers", spark.range(3), fail_validation)
    warehouse.create("numbers", spark.range(3).schema)
    assert collect_sorted_rows(warehouse.read("numbers")) == []


def test_path_traversal_in_table_name_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace("../elsewhere", spark.range(1))


def test_tables_missing_from_catalog_are_recovered_from_storage(spark, tmp_path):
    folder = str(tmp_path / "with space")
    old_warehouse, new_warehouse = (
        Warehouse(spark, folder, f"db_{uuid.uuid4().hex}") for _ in range(2)
    )
    keyed_table = KeyedTable.create(
        old_warehouse, "things", make_df(spark).schema, ["key"], "someone's (things)"
    )
    keyed_table.overwrite(make_df(spark, ("a", 1, "old")))
    old_warehouse.write_partition("log", spark.range(1), "batch", 7)

    reopened_table = KeyedTable(new_warehouse, "things")
    reopened_table.upsert(make_df(spark, ("b", 1, "new")))
    assert collect_sorted_rows(reopened_table.read()) == [
        ("a", 1, "old"),
        ("b", 1, "new"),
    ]
    assert new_warehouse.description("things") == "someone's (things)"
    assert collect_sorted_rows(new_warehouse.read("log")) == [(0, 7)]


def test_overwrite_preserves_primary_key_and_description(spark, warehouse, table):
    table.overwrite(
        make_df(spark, ("c", 1, "new")).selectExpr("value", "age", "key AS KEY")
    )
    assert collect_sorted_rows(table.read()) == [("c", 1, "new")]
    assert KeyedTable(warehouse, "things").keys == ["key"]
    assert warehouse.description("things") == "someone's things"


@pytest.mark.parametrize("write", [KeyedTable.overwrite, KeyedTable.upsert])
def test_key_violations_and_schema_mismatches_are_rejected(spark, table, write):
    original_rows = collect_sorted_rows(table.read())
    with pytest.raises(KeyViolationError) as exc_info:
        write(table, make_df(spark, *[(None, 1, "x")] * 3, *[("c", 1, "x")] * 2))
    assert (exc_info.value.null_key_rows, exc_info.value.repeated_keys) == (3, 1)
    with pytest.raises(SchemaMismatchError):
        write(table, make_df(spark).selectExpr("key", "bigint(age) AS age", "value"))
    assert collect_sorted_rows(table.read()) == original_rows


def test_upsert_inserts_and_updates(spark, table):
    table.upsert(make_df(spark, ("b", 0, None), ("c", 0, "new")))
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, "old"),
        ("b", 0, None),
        ("c", 0, "new"),
    ]


def test_feature_lookup_supports_differently_named_join_key(spark, table):
    owners_df = spark.createDataFrame([("a",), ("A",), (None,)], "owner string")
    features_df = look_up_features(owners_df, table, ["age"], lookup_key="owner")
    assert collect_sorted_rows(features_df) == [
        ("A", None, False),
        ("a", 1, True),
        (None, None, False),
    ]
    with pytest.raises(SchemaMismatchError, match="cannot stand for the key"):
        look_up_features(owners_df, table, lookup_key=["owner", "year"])


def test_older_row_never_replaces_a_newer_one(spark, table):
    changes_df = make_df(
        spark, ("a", 2, "x"), ("a", 2, "y"), ("a", 2, None), ("b", 4, "late")
    )
    for _ in range(2):
        table.keep_newest(changes_df, ["age"])
        assert collect_sorted_rows(table.read()) == [("a", 2, "y"), ("b", 5, "old")]


def test_keep_newest_writes_batch_only_once(spark, table):
    changes_df = make_df(
        spark, ("a", 2, "newer"), *[(str(key), 1, "new") for key in range(20)]
    )
    rows_written = count_written_rows(
        spark, lambda: table.keep_newest(changes_df, ["age"]), "value"
    )
    # Besides the table itself, only the existing row whose key matches the batch is written.
    assert (table.read().count(), rows_written) == (22, 23)


def test_empty_or_null_key_batch_leaves_table_unchanged(spark, table):
    original_files = table.read().inputFiles()
    table.keep_newest(make_df(spark), ["age"])
    with pytest.raises(KeyViolationError) as exc_info:
        table.keep_newest(
            make_df(spark, (None, 1, "x"), (None, 2, "y"), ("c", 1, "z")), ["age"]
        )
    assert (exc_info.value.null_key_rows, exc_info.value.repeated_keys) == (1, 0)
    assert table.read().inputFiles() == original_files


def test_keep_newest_compacts_batch_together_with_pending_changes(
    spark, warehouse, table
):
    with settings(spark, {REWRITE_BYTES_SETTING: "0"}):
        table.keep_newest(
            make_df(spark, ("a", 2, "pending"), ("c", 2, "pending")), ["age"]
        )
    table.keep_newest(make_df(spark, ("c", 3, None), *[("d", None, None)] * 2), ["age"])
    expected = [("a", 2, "pending"), ("b", 5, "old"), ("c", 3, None), ("d", None, None)]
    assert (
        collect_sorted_rows(warehouse.read("things"))
        == collect_sorted_rows(table.read())
        == expected
    )


@pytest.fixture
def large_table(spark, table, as_if_huge):
    exprs = "string(id) AS key", "5 AS age", "md5(string(id)) AS value"
    table.overwrite(spark.range(2000).selectExpr(*exprs))
    return table


def test_small_merges_do_not_rewrite_large_table(spark, warehouse, large_table):
    original_files = warehouse.read("things").inputFiles()
    large_table.upsert(make_df(spark, ("7", 1, "first"), ("new", 1, "first")))
    large_table.keep_newest(
        make_df(spark, ("7", 2, "second"), ("8", 4, "late")), ["age"]
    )
    assert warehouse.read("things").inputFiles() == original_files

    merged = collect_sorted_rows(large_table.read())
    assert len(merged) == 2001
    assert [row for row in merged if row[1] != 5] == [
        ("7", 2, "second"),
        ("new", 1, "first"),
    ]
    assert (
        collect_sorted_rows(spark.table(warehouse.identifier("things_current")))
        == merged
    )
    large_table.compact()
    assert (
        collect_sorted_rows(warehouse.read("things"))
        == collect_sorted_rows(large_table.read())
        == merged
    )


def test_changes_are_compacted_once_their_cost_reaches_rewrite_cost(
    spark, warehouse, large_table
):
    for age in range(6, 10):
        exprs = "string(id) AS key", f"{age} AS age", "md5(string(-id)) AS value"
        large_table.upsert(spark.range(2000).selectExpr(*exprs))
    assert warehouse.read("things").filter("age = 5").isEmpty()
    assert collect_sorted_rows(large_table.read().groupBy("age").count()) == [(9, 2000)]


def test_overwrite_invalidates_pending_changes_even_if_interrupted(
    spark, large_table, stop_before
):
    large_table.upsert(make_df(spark, ("7", 1, "pending")))
    stop_before("replace", "things_changes")
    with pytest.raises(Stop):
        large_table.overwrite(make_df(spark, ("7", 0, "whole")))
    assert collect_sorted_rows(large_table.read()) == [("7", 0, "whole")]


def test_sources_support_table_aliases_mixed_case_and_missing_columns(spark, warehouse):
    warehouse.replace(
        "patients", spark.sql("SELECT 'a' AS ID, '1.0E7' AS Healthcare_Coverage")
    )
    for source in EVENT_SOURCES:
        alias = source.table.removeprefix("patient_")
        warehouse.replace(alias, spark.sql(f"SELECT 'a' AS {source.key.upper()}"))
    assert collect_sorted_rows(prepare_patients(warehouse)) == [
        ("a", *[None] * 8, 1e7, 1, 1, 1, 1, 1)
    ]
