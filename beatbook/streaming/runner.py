"""Run streaming queries that write to tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from beatbook.core.folders import join_path, scratch_scope
from beatbook.core.session import configured

STATE_PARTITIONS = 200

# State is unbounded without a watermark, so store it on disk in RocksDB rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame (``rows``) with callbacks to ``save`` each versioned batch and ``read`` the result.

    After a failure the last batch is replayed with the same version, so ``save`` must be
    idempotent. Aggregations emit only their updated rows.
    """

    rows: DataFrame
    output: str
    save: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    stateful: bool = True

    def start(
        self, every: str | None = None, state_partitions: int = STATE_PARTITIONS
    ) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as "1 minute".

        Without an interval, the query processes all available input and stops.

        Spark fixes ``state_partitions`` at the first start for the lifetime of the checkpoint, so
        size it for the expected state growth. User-defined state store settings take precedence.
        """
        spark = self.rows.sparkSession
        settings = {
            name: spark.conf.get(name, None) or default
            for name, default in STATE_SETTINGS.items()
        }
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode("update")
            .foreachBatch(self._save_batch)
            .trigger(**trigger)
        )
        with configured(
            spark, settings | {"spark.sql.shuffle.partitions": str(state_partitions)}
        ):
            return writer.option(
                "checkpointLocation", join_path(self.output, "checkpoint")
            ).start()

    def catch_up(self, state_partitions: int = STATE_PARTITIONS) -> DataFrame:
        """Process all available input and return the saved result."""
        self.start(state_partitions=state_partitions).awaitTermination()
        return self.read()

    def _save_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Save a micro-batch, caching it first if the query is stateful.

        Evaluating a batch commits the streaming state, so it must happen only once even if ``save``
        runs several actions.
        """
        try:
            if self.stateful:
                batch.persist().count()
            with scratch_scope():
                self.save(batch, batch_id + 1)
        finally:
            batch.unpersist()
