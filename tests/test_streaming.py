"""A stream that dies after writing a batch, but before Spark has noted that, gets it again."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from costloom.sources.tables import ParquetFolder
from costloom.streaming import claims, counts, models, queries
from costloom.streaming.landing import Landing, replay_tables
from tests.stated_queries import REFERENCE_SQL
from tests.support import (
    Stop,
    assert_matches_sql,
    collect_sorted_rows,
    count_written_rows,
    utc,
    write_tables,
)

STREAMING_QUERIES = [
    query for query in REFERENCE_SQL if query.__module__ == queries.__name__
]


@pytest.mark.parametrize("query", STREAMING_QUERIES, ids=lambda query: query.__name__)
def test_repeated_batch_changes_nothing(spark, odd_dir, monkeypatch, query):
    start, delivered = Landing.start, []

    def start_die_and_resume(landing, name, rows, sink, *options):
        def dying_sink(batch, batch_id):
            sink(batch, batch_id)
            delivered.append(batch_id)
            if delivered == [0, 1]:
                raise Stop

        stream = start(landing, name, rows, dying_sink, *options)
        try:
            stream.awaitTermination()
        except StreamingQueryException:
            stream = start(landing, name, rows, dying_sink, *options)
        return stream

    monkeypatch.setattr(Landing, "start", start_die_and_resume)
    monkeypatch.setattr(claims, "_BATCHES_PER_CLEARING", 1)
    assert_matches_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL[query])
    assert delivered == [0, 1, 1, 2]


def test_a_claim_counts_once_wherever_its_copies_arrive(spark, warehouse, tmp_path):
    landing = Landing(warehouse, str(tmp_path))
    months = []
    for claim_ids in ([1, 1], [1, 1, 2, 2, 2], [2]):
        rows = [(claim_id, utc("2024-03-09")) for claim_id in claim_ids]
        arriving = spark.createDataFrame(rows, "claim_id long, start_at timestamp")
        arriving.write.parquet(f"{tmp_path}/claims", "append")
        claims.start_monthly_counts(landing).awaitTermination()
        months += collect_sorted_rows(
            warehouse.read(claims.MONTHLY_CLAIMS).select("claim_count", "copy_count")
        )
    assert months == [(1, 1), (2, 5), (2, 6)]


def test_claim_waits_across_stops_and_is_released_once(spark, warehouse, tmp_path):
    folder = write_tables(
        tmp_path / "tables",
        claims=[
            {"claim_id": 1, "patientid": "a", "loaded_at": utc("2020-01-01")},
            {"claim_id": 2, "patientid": "never", "loaded_at": utc("2023-01-01")},
        ],
        patients=[
            {"id": "a", "loaded_at": utc(day)} for day in ("2021-06-01", "2022-06-01")
        ],
    )
    landing = Landing(warehouse, str(tmp_path / "landing"))
    released = []
    for _ in replay_tables(
        ParquetFolder(spark, folder), ["claims", "patients"], landing.folder
    ):
        claims.start_holding(landing).awaitTermination()
        released.append(
            collect_sorted_rows(
                warehouse.read(claims.RELEASED_CLAIMS).select("claim_id")
            )
        )
    assert released == [[], [(1,)], [(1,)]]
    assert collect_sorted_rows(
        claims.get_pending_claims(warehouse).select("claim_id")
    ) == [(2,)]


def test_each_claim_is_written_once_whatever_is_null_or_repeated(
    spark, warehouse, tmp_path
):
    # The patients and their claims are made up for the test.
    first = utc("2024-01-01")
    second = utc("2024-01-02")
    arriving = [
        *[("a", first)] * 2,
        ("a", None),
        ("undated", first),
        ("", first),
        (None, first),
    ]
    records = [*[("a", second)] * 2, ("undated", None), ("idle", first), (None, first)]
    for name, key, rows in (
        ("claims", "patientid", arriving),
        ("patients", "id", records),
    ):
        landed = spark.createDataFrame(rows, f"{key} string, loaded_at timestamp")
        landed.write.parquet(f"{tmp_path}/{name}")
    landing = Landing(warehouse, str(tmp_path))

    written = count_written_rows(
        spark, lambda: claims.start_holding(landing).awaitTermination(), "note"
    )
    expected = [("", 0, 1, 0), ("a", 2, 1, 2), ("undated", 0, 1, 0)]
    assert collect_sorted_rows(claims.summarize_holds_by_patient(warehouse)) == expected
    assert collect_sorted_rows(
        claims.get_pending_claims(warehouse).select("patientid")
    ) == [("",)]
    assert written == 5


def test_a_batch_leaves_the_files_of_held_claims_in_place(
    spark, warehouse, odd_dir, tmp_path
):
    landing = Landing(warehouse, str(tmp_path))
    files = []
    for _ in replay_tables(
        ParquetFolder(spark, odd_dir), ["claims"], landing.folder, waves=2
    ):
        claims.start_holding(landing).awaitTermination()
        files.append(set(warehouse.read(claims.HELD_CLAIMS).inputFiles()))
    assert set() < files[0] < files[1]


def test_only_experiments_with_a_new_loss_are_ranked_again(
    spark, warehouse, odd_dir, tmp_path
):
    landing = Landing(warehouse, str(tmp_path))
    tables = ParquetFolder(spark, odd_dir)
    log = tables.read("run_metrics")
    log.write.parquet(f"{tmp_path}/run_metrics")
    models.start_leaderboard(landing, tables).awaitTermination()
    leaders = warehouse.read(models.LEADERS)
    touched, *others = leaders.collect()
    warehouse.replace(
        models.LEADERS, leaders.withColumn("best_loss", -leaders["best_loss"])
    )

    again = log.filter(log["run_id"] == touched.best_run_id)
    again.write.parquet(f"{tmp_path}/run_metrics", "append")
    models.start_leaderboard(landing, tables).awaitTermination()
    untouched = [(*row[:-1], -row.best_loss) for row in others]
    assert others and collect_sorted_rows(
        warehouse.read(models.LEADERS)
    ) == collect_sorted_rows([touched, *untouched])


def test_file_that_lands_with_an_old_modification_time_is_taken_in(
    spark, warehouse, tmp_path
):
    landing = Landing(warehouse, str(tmp_path))
    claim = spark.sql("SELECT 'a' AS patientid, current_timestamp() AS loaded_at")
    for modified in (utc("2025-01-01"), utc("2020-01-01")):
        claim.write.mode("append").parquet(str(tmp_path / "claims"))
        for file in tmp_path.glob("claims/part-*"):
            os.utime(file, (modified.timestamp(), modified.timestamp()))
        counts.start_counting(landing).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(counts.LIVE_COUNTS).select("claimcount")
    ) == [(2,)]
