"""Shared runner for streaming jobs, with a file source and a checkpoint next to the outputs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from labelyard.errors import InvalidRequest
from labelyard.operators.relations import empty_table
from labelyard.session import STREAM_SETTINGS, apply_default_settings
from labelyard.sources import FolderTables, Source, open_source
from labelyard.storage.versioned import VersionedTable
from labelyard.storage.warehouse import Destination, open_warehouse


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: maximum number of source files per micro-batch; None for no limit.
        interval: processing-time trigger interval, such as `5 minutes`, for a job that runs until
            it is stopped. If None, the job processes all available data and returns.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamJob:
    """A streaming job with its own warehouse directory, `streams/<name>`.

    Writes are keyed by batch ID, which makes them idempotent. On restart Spark replays the
    uncommitted batch with the same ID and rows, so no data is lost or duplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        source: Source,
        warehouse: Destination,
        pace: TriggerConfig,
    ):
        tables = open_source(spark, source)
        if not isinstance(tables, FolderTables):
            raise InvalidRequest(
                "A stream needs a folder of Parquet tables as its source."
            )
        apply_default_settings(spark, STREAM_SETTINGS)
        self.tables = tables
        self.store = open_warehouse(spark, warehouse)
        self.name = name
        self.folder = f"streams/{name}"
        self.pace = pace
        self._stored: list[VersionedTable] = []

    def stream(self, table: str) -> DataFrame:
        """Read the source table `table` as a streaming DataFrame."""
        return self.tables.stream(table, self.pace.files_per_batch)

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        sorted_by: str | None = None,
    ) -> VersionedTable:
        """Open a versioned table in the job's directory and track it for version expiry."""
        table_path = f"{self.folder}/{name}"
        self._stored.append(
            VersionedTable(self.store, table_path, schema, keys, sorted_by=sorted_by)
        )
        return self._stored[-1]

    def show(self, table: VersionedTable) -> None:
        """Point the view `live_<name>` at the current version of `table`; expire old versions."""
        self.store.register_view(f"live_{self.name}", table.sql())
        for stored_table in self._stored:
            stored_table.expire()

    def keep(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite `name` in the job's directory with `df` and return the stored data."""
        return self.store.replace(f"{self.folder}/{name}", df)

    def append(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write `df` as the partition for `batch_id` in the append-only output `name`."""
        self.keep(f"{name}/batch={batch_id}", df)

    def appended(self, name: str, schema: str) -> DataFrame:
        """Return all rows that `append` has written to the output `name`."""
        if not self.store.has(f"{self.folder}/{name}"):
            return empty_table(self.store.spark, schema)
        return self.store.read(f"{self.folder}/{name}", schema).drop("batch")

    def run(self, writer: DataStreamWriter) -> None:
        """Run the stream from its checkpoint until it has caught up or is stopped."""
        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_path = self.store.path(f"{self.folder}/checkpoint")
        query = (
            writer.option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
