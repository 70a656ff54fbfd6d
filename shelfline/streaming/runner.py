"""Run streaming queries with exactly-once micro-batch writes to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfline.functions.sql import hash_bucket
from shelfline.schema import TableSpec
from shelfline.session import temporary_settings
from shelfline.sources.archive import Archive
from shelfline.sources.scratch import Scratch
from shelfline.sources.warehouse import CommitMetadata, Table, Warehouse

# State grows with the number of keys, so keep it on disk in RocksDB and checkpoint only changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """Idempotent table writes for one micro-batch.

    After a failure, Spark replays a micro-batch with the same batch ID (`number`). Each table
    records the last committed ID, so a replayed write is skipped and returns the rows already
    written.
    """

    stream: str
    number: int
    warehouse: Warehouse
    scratch: Scratch

    def append(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        return self._write_once(self.warehouse.table(spec), Table.append, df)

    def log(
        self, spec: TableSpec, df: DataFrame
    ) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
        """Append rows to a log table, storing the batch ID in its `micro_batch` column.

        Return the appended rows and a function that reads rows from earlier micro-batches, pruned
        to the partitions that a given DataFrame maps to. Both replace `micro_batch` with an
        `is_new` flag.
        """
        snapshot = self.warehouse.table(spec)
        select_exprs = [
            "* EXCEPT (micro_batch)",
            f"micro_batch = {self.number} AS is_new",
        ]

        def read_history(keys_df: DataFrame) -> DataFrame:
            return (
                snapshot.read_parts(keys_df)
                .filter(f"micro_batch < {self.number}")
                .selectExpr(*select_exprs)
            )

        new_df = self.append(spec, df.selectExpr("*", f"{self.number} AS micro_batch"))
        return new_df.selectExpr(*select_exprs), read_history

    def recall_keys(self, table: Table, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows matching the keys in `keys_df`, materialized for reuse."""
        return (
            table.read()
            if table.is_blank
            else self.scratch.materialize(table.read_keys(keys_df))
        )

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        return self._write_once(self.warehouse.table(spec), Table.replace, df)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert `df` into an open table. `df` may be derived from that same table."""
        return self._write_once(table, Table.upsert, df)

    def _write_once(
        self,
        table: Table,
        write_fn: Callable[[Table, DataFrame, CommitMetadata], DataFrame],
        df: DataFrame,
    ) -> DataFrame:
        if table.notes.get(self.stream, -1) < self.number:
            return write_fn(table, df, {self.stream: self.number})
        # Force evaluation: Spark commits streaming state only when the micro-batch is computed.
        df.write.format("noop").mode("append").save()
        table.register()
        return table.last_written()


@dataclass(frozen=True)
class Streams:
    """Starts streaming queries with shared source, sink and trigger settings.

    With an `interval` such as "1 minute", a query keeps running. Without one, it processes the
    files that have arrived since its last run and then stops.

    Two settings are fixed when a stream first starts, so size them for future data volumes.
    `key_partitions` is the number of hash partitions in product-keyed tables; a micro-batch reads
    only the partitions containing its products. `state_partitions` is the number of state store
    partitions and defaults to the session's number of shuffle partitions.
    """

    archive: Archive
    warehouse: Warehouse
    interval: str | None = None
    files_per_trigger: int = 1000
    key_partitions: int = 256
    state_partitions: int | None = None

    @property
    def by_product(self) -> str:
        """The partition expression for tables that are looked up by product."""
        return hash_bucket("upc", self.key_partitions)

    def source(self, spec: TableSpec) -> DataFrame:
        return self.archive.stream(spec, self.files_per_trigger)

    def source_for_parsing(self, spec: TableSpec) -> DataFrame:
        return self.archive.stream_for_parsing(spec, self.files_per_trigger)

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, MicroBatch], object],
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` with each micro-batch's new or updated rows.

        The checkpoint is stored in the warehouse so that it is kept and moved with the tables.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with Scratch(self.warehouse.spark) as scratch:
                write_batch(
                    batch_df, MicroBatch(name, batch_id, self.warehouse, scratch)
                )

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        spark = stream_df.sparkSession
        with temporary_settings(
            spark, _build_state_settings(spark, self.state_partitions)
        ):
            return writer.start(
                checkpointLocation=self.warehouse.folder.path(f"_streams/{name}")
            )


def _build_state_settings(
    spark: SparkSession, n_partitions: int | None
) -> dict[str, str]:
    """Build the settings a query captures at startup, preserving the user's state store config."""
    settings = {
        name: spark.conf.get(name, value) for name, value in _STATE_SETTINGS.items()
    }
    return (
        settings | {"spark.sql.shuffle.partitions": str(n_partitions)}
        if n_partitions
        else settings
    )
