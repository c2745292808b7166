"""Read landing zones as streams and replay historical data into them."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from costloom.schema import TABLE_SCHEMAS
from costloom.session import run_concurrently
from costloom.sources import filesystem
from costloom.sources.csv_files import read_text, unpack_archive, unpacked_path
from costloom.sources.tables import Tables
from costloom.sources.warehouse import Warehouse

BATCH_ID_COLUMN = "batch_id"


@dataclass(frozen=True)
class Landing:
    """A folder of incoming files and the warehouse that its streams write to.

    Without a trigger ``interval`` such as ``"5 minutes"``, streams process all available data and
    then stop.
    """

    warehouse: Warehouse
    folder: str
    interval: str | None = None
    bytes_per_batch: int = 256 * 2**30

    @property
    def spark(self) -> SparkSession:
        return self.warehouse.spark

    def exists(self, name: str) -> bool:
        return filesystem.exists(self.spark, f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        """Stream the Parquet files under ``<folder>/<name>`` using the declared schema."""
        path = f"{self.folder}/{name}"
        return self._reader(path).schema(TABLE_SCHEMAS[name]).parquet(path)

    def csv_lines(self, name: str) -> DataFrame:
        """Stream the lines of whole CSV files under ``<folder>/table_name=<name>``."""
        path = unpacked_path(self.folder, name)
        return read_text(self._reader(path), path)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        sink: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a streaming query, resuming from its checkpoint in the warehouse if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.warehouse.path("_streams", name))
            .foreachBatch(sink)
            .trigger(**trigger)
            .start()
        )

    def _reader(self, path: str) -> DataStreamReader:
        filesystem.make_folder(self.spark, path)
        # With the default maxFileAge, Spark skips files over a week older than the newest one seen.
        return self.spark.readStream.options(
            maxBytesPerTrigger=self.bytes_per_batch, maxFileAge="36500d"
        )


def replay_tables(
    tables: Tables,
    names: Sequence[str],
    folder: str,
    time_column: str = "loaded_at",
    waves: int = 3,
) -> Iterator[None]:
    """Replay tables into ``folder`` in ``waves`` chronological batches, yielding after each."""
    epoch_micros = unix_micros(time_column)
    for range_filter in _build_range_filters(
        tables.read(names[0]), epoch_micros, col(time_column), timestamp_micros, waves
    ):
        writers = {
            name: tables.read(name).filter(range_filter).write.mode("append")
            for name in names
        }
        write_tasks = [
            partial(writer.parquet, f"{folder}/{name}")
            for name, writer in writers.items()
        ]
        run_concurrently(tables.spark, write_tasks)
        yield


def replay_deliveries(
    csv_lines_df: DataFrame, folder: str, waves: int = 3
) -> Iterator[None]:
    """Replay archived deliveries as CSV in ``waves`` chronological batches, yielding after each."""
    delivery_id = col("delivery_id")
    for range_filter in _build_range_filters(
        csv_lines_df, delivery_id, delivery_id, lit, waves
    ):
        unpack_archive(csv_lines_df.filter(range_filter), folder)
        yield


def _build_range_filters(
    df: DataFrame,
    numeric_value: Column,
    value: Column,
    from_numeric: Callable[[Column], Column],
    num_ranges: int,
) -> list[Column]:
    """Build filters splitting ``value`` into equal-width ranges, the first and last open-ended."""
    [(low, high)] = df.agg(F.min(numeric_value), F.max(numeric_value)).collect()
    low, span = (0, 0) if low is None else (low, high - low + 1)
    boundary_filters = [
        value >= from_numeric(lit(low + span * i // num_ranges))
        for i in range(1, num_ranges)
    ]
    return [
        gte_lower & ~gte_upper
        for gte_lower, gte_upper in pairwise([lit(True), *boundary_filters, lit(False)])
    ]
