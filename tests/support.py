"""Helpers for building small test tables and comparing results."""

import math
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import compress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import RDD
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from costloom.boosting.cells import CELLS_PER_TASK_SETTING, AggregatedExamples
from costloom.operators.sizing import BROADCAST_BYTES_SETTING
from costloom.operators.skew import HOT_KEY_ROWS_SETTING
from costloom.schema import TABLE_SCHEMAS
from costloom.sources.keyed import REWRITE_BYTES_SETTING

# Force small tables through the code paths for large and skewed data, and use a session
# time zone far from UTC.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: "2",
    BROADCAST_BYTES_SETTING: "0",
    REWRITE_BYTES_SETTING: "0",
    CELLS_PER_TASK_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}
# Make every shuffle produce far more partitions than a small table needs.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


class Stop(Exception):
    """Raised to simulate the job being killed."""


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_tables(data_dir: Path, files: int = 1, **tables: list[dict]) -> str:
    """Write each input table as ``files`` Parquet files.

    Omitted tables are empty and omitted columns are null.
    """
    for name, schema in TABLE_SCHEMAS.items():
        if name == "run_models":
            continue
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part_no in range(files):
            part_rows = tables.get(name, [])[part_no::files]
            arrow_table = pa.Table.from_pylist(part_rows, to_arrow_schema(schema))
            pq.write_table(arrow_table, table_dir / f"part-{part_no}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def _row_sort_key(row: tuple) -> tuple:
    float_mask = [isinstance(value, float) and math.isfinite(value) for value in row]
    exact_key = [
        "" if skip else repr(value) for value, skip in zip(row, float_mask, strict=True)
    ]
    return exact_key, list(compress(row, float_mask))


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect a result as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns], strict=True)
    utc_rows = (
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in result
    )
    return sorted(utc_rows, key=_row_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    dtypes = [
        (field.name, from_arrow_type(field.type).simpleString())
        for field in expected.schema
    ]
    assert df.dtypes == dtypes
    assert_same_rows(df, expected)


def bytes_collected_per_node(job: Callable[[], object], passes: int = 3) -> float:
    """Return the maximum bytes collected per open tree node over the first training passes."""
    original_teach = AggregatedExamples.teach
    original_collect = RDD.collect
    results = []
    sizes = []

    def collect_spy(rdd):
        results.append(original_collect(rdd))
        return results[-1]

    def teach_spy(self, learners):
        n_open_nodes = sum(len(learner.ask().open_nodes) for learner in learners)
        results.clear()
        original_teach(self, learners)
        assert results
        sizes.append(len(pickle.dumps(results)) / n_open_nodes)
        if len(sizes) == passes:
            raise Stop

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setattr(RDD, "collect", collect_spy)
        patch.setattr(AggregatedExamples, "teach", teach_spy)
        job()
    return max(sizes)


def tasks_per_pass(spark: SparkSession, job: Callable[[], object]) -> int:
    """Count the Spark tasks in a training job's first pass."""
    original_teach = AggregatedExamples.teach
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex

    def teach_in_job_group(self, learners):
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            original_teach(self, learners)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        raise Stop

    with pytest.MonkeyPatch.context() as patch, pytest.raises(Stop):
        patch.setattr(AggregatedExamples, "teach", teach_in_job_group)
        job()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(group_id)
    ]
    return sum(
        tracker.getStageInfo(stage).numTasks for info in jobs for stage in info.stageIds
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows read by the file scan, before the post-scan filter is applied."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_written_rows(
    spark: SparkSession, job: Callable[[], object], column: str
) -> int:
    """Count rows written to Parquet outputs containing ``column``, including intermediate ones."""
    original_write = DataFrameWriter.parquet
    counts = []

    def write_spy(writer, path):
        original_write(writer, path)
        written_df = spark.read.parquet(path)
        if column in written_df.columns:
            counts.append(written_df.count())

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_spy)
        job()
    return sum(counts)


def get_executed_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
