"""Shared configuration and execution logic for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from doorstep.sources.scratch import scratch_scope

# Defaults that session settings override. A query keeps the state store provider it started with.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with a micro-batch writer and a reader for the stored result.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. The tables commit
    each batch ID only once, so every row is written exactly once.
    """

    rows: DataFrame
    checkpoint_dir: str
    store_batch: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job with a trigger such as ``processingTime="1 minute"``."""
        conf = self.rows.sparkSession.conf
        for key, value in STATE_SETTINGS.items():
            conf.set(key, conf.get(key, None) or value)
        return (
            self.rows.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint_dir)
            .foreachBatch(self._handle)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.result()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Spark commits streaming state only when the batch is evaluated, so force evaluation
            # even if all its outputs have already been written.
            batch_df.count()
            with scratch_scope(batch_df.sparkSession):
                self.store_batch(batch_df, batch_id)
        finally:
            batch_df.unpersist()
