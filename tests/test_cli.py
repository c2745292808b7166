import pytest

from costloom import cli
from costloom.schema import EVENT_SOURCES
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)


def test_pipeline_runs_end_to_end_from_csv_to_predictions(spark, tmp_path):
    # Synthetic patients whose cost is 100 times their event count.
    patients = [f"p{i},{100 * (i % 4)}" for i in range(200)]
    (tmp_path / "patients.csv").write_text(
        "\n".join(["Id,Healthcare_Coverage", *patients])
    )
    events = [f"p{i}" for i in range(200) for _ in range(i % 4)]
    for source in EVENT_SOURCES:
        (tmp_path / f"{source.table}.csv").write_text("\n".join([source.key, *events]))

    db_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--database",
        "from_command_line",
    ]
    assert cli.main(["publish", *db_args]) == 1
    for command in (
        ["features-from-csv", "--run-key", "today", "--source-folder", str(tmp_path)],
        ["retrain-with-lookup", "--n-trials", "1"],
        ["register"],
        ["score"],
    ):
        assert cli.main([*command, *db_args]) == 0
    predictions = spark.table("from_command_line.model_predictions").collect()
    assert len(predictions) == 200
    assert all(abs(row.prediction - 100 * row.claimcount) < 40 for row in predictions)
    assert cli.main(["score", "--model-name", "unknown", *db_args]) == 1


def test_stream_processes_only_new_files_on_restart(spark, tmp_path):
    db_args = ["--warehouse", str(tmp_path / "warehouse"), "--database", "streamed"]
    claim_df = spark.sql("SELECT 'a' AS patientid, current_timestamp() AS loaded_at")
    for expected_count in (1, 2):
        claim_df.write.mode("append").parquet(str(tmp_path / "landing" / "claims"))
        assert (
            cli.main(
                ["stream-counts", "--landing", str(tmp_path / "landing"), *db_args]
            )
            == 0
        )
        counts_df = spark.table("streamed.live_event_counts").select(
            "patientid", "claimcount"
        )
        assert collect_sorted_rows(counts_df) == [("a", expected_count)]


def test_query_result_is_written(spark, small_dir, tmp_path):
    output = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "event_key_audit", "--tables", small_dir, "--output", output]
        )
        == 0
    )
    assert spark.read.parquet(output).count() == 5
