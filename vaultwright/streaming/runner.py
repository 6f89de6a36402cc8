"""Run streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vaultwright.sources.inputs import read_stream
from vaultwright.sources.stored import StoredTable

# Without a watermark, state grows with the number of keys, so default to RocksDB to keep it off the heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def open_batch_log(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    cluster_by: Sequence[str] = (),
) -> StoredTable:
    """Open a log table for micro-batch appends, with compaction to limit the number of small files."""
    return StoredTable(spark, path, schema, compact_after=16, cluster_by=cluster_by)


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a file stream.

    Without an ``interval`` (such as ``"5 minutes"``), the query processes all available data and stops,
    and the next run resumes from the checkpoint. ``files_per_batch`` limits the size of a micro-batch.
    """

    files_per_batch: int = 10_000
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
        return read_stream(spark, data_dir, table_name, self.files_per_batch)

    def run(
        self,
        stream: DataFrame,
        output_dir: str,
        write_batch: Callable[[DataFrame, str], object],
    ) -> None:
        """Call ``write_batch`` for each micro-batch with a label that is stable across replays.

        The checkpoint is stored in ``<output_dir>/progress``. Tables written by ``write_batch`` belong
        in ``output_dir`` too, because their batch labels and the checkpoint are only valid together.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{output_dir}/progress")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
            )
        )
        with _apply_state_store_defaults(stream.sparkSession):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them when it starts."""
    unset_keys = [
        key for key in _STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
