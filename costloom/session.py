"""Spark session setup, shared scratch storage, and DataFrame and concurrency helpers."""

import logging
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costloom.sources.filesystem import temporary_folder

log = logging.getLogger("costloom")

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Flows and streaming micro-batches repeatedly run the same few hundred query plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries keep state for every key seen, which would outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_CONCURRENT_JOBS = 8
_TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"


def create_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any other session."""
    builder = SparkSession.builder.appName("costloom")
    return builder.config(map={**_SETTINGS, **(overrides or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if shared_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="costloom-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/costloom-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame so that it is computed once and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    # Without new expression IDs, Spark can fail to join a checkpoint with its own source.
    return rows.checkpoint().toDF(*rows.columns)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage the DataFrame as temporary Parquet files that are deleted on exit.

    Use this instead of ``materialize`` for large or wide DataFrames.
    """
    spark = rows.sparkSession
    with temporary_folder(spark, get_shared_dir(spark)) as staging_dir:
        rows.write.mode("append").parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def timestamp_statistics(spark: SparkSession) -> Iterator[None]:
    """Temporarily write Parquet timestamps with min/max statistics to enable data skipping.

    Spark's default type, INT96, has no such statistics and can only be changed at session level.
    """
    previous_type = spark.conf.get(_TIMESTAMP_TYPE_SETTING)
    spark.conf.set(_TIMESTAMP_TYPE_SETTING, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(_TIMESTAMP_TYPE_SETTING, previous_type)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small metadata DataFrame that can be read without a Python worker."""
    records = pa.array([tuple(row) for row in rows], pa.struct(to_arrow_schema(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), schema).coalesce(
        1
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently[R](
    spark: SparkSession, actions: Iterable[Callable[[], R]]
) -> list[R]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def in_background[T](
    spark: SparkSession, action: Callable[[list[T]], None]
) -> Iterator[Callable[[Iterable[T]], None]]:
    """Yield a non-blocking function that enqueues items for a background Spark action.

    Calls to the action run serially, each on all items queued since the last call. The first
    failure is raised by a later enqueue or on exit, which blocks until all items are processed.
    """
    queue, futures = deque(), []

    def drain_queue() -> None:
        items = [queue.popleft() for _ in range(len(queue))]
        if items:
            action(items)

    def enqueue(items: Iterable[T]) -> None:
        while futures and futures[0].done():
            futures.pop(0).result()
        queue.extend(items)
        futures.append(pool.submit(inheritable_thread_target(spark)(drain_queue)))

    with ThreadPoolExecutor(1) as pool:
        yield enqueue
    for future in futures:
        future.result()
