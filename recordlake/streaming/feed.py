"""Source, checkpoint and trigger configuration for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from recordlake.settings import session_settings

BatchHandler = Callable[[DataFrame, int], None]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class FileFeed:
    """A streaming file source that watches an input directory.

    With an ``interval``, such as ``"1 minute"``, a query runs indefinitely. Otherwise it uses ``availableNow``.
    """

    inbox: str
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read incoming Parquet files as a streaming DataFrame."""
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.inbox)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this feed's checkpoint and trigger."""
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )

    def for_each_batch(self, df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a stateless query that passes each micro-batch and its ID to ``handler``."""
        return self.writer(df).foreachBatch(handler).start()

    def for_each_result(self, df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Start a stateful query in update mode and pass each non-empty batch to ``handler``, cached for reuse."""

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist()
            try:
                # count() also forces upstream stateful operators to finish the batch in every partition.
                if batch_df.count():
                    handler(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        spark = df.sparkSession
        settings = {
            # Default to RocksDB because per-customer state does not fit in the executor heap.
            _STATE_STORE_PROVIDER_KEY: spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            ),
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
        with session_settings(spark, settings):
            return (
                self.writer(df)
                .outputMode("update")
                .foreachBatch(process_cached_batch)
                .start()
            )
