"""Base class for streaming jobs: checkpointing in the store, on-disk state, and long-running or catch-up execution.

No job sets a watermark. Duplicates and late rows can arrive with unbounded delay, and each row must
still count exactly once, so state is never evicted. It stays small, at one ID per row seen.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pantrylake.session import SHUFFLE_PARTITIONS, unless_set
from pantrylake.sources.store import Store

# Use RocksDB because state outgrows the heap. Changelog checkpointing uploads only each batch's changes.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A job that keeps `table` up to date. When restarted on the same store, it resumes from its checkpoint."""

    table: str

    def __init__(self, store: Store):
        self.store = store

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the job's stream writer with its sink configured."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output table as of the last completed batch."""

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start the job with the arguments of `DataStreamWriter.trigger`, such as `processingTime='5 minutes'`.

        The first run fixes the state partition count: the session's shuffle partitions if set, else default parallelism.
        """
        spark = self.store.spark
        writer = self.writer().option(
            "checkpointLocation", f"{self.store.root}/checkpoints/{self.table}"
        )
        # A query copies the session config at startup, so these settings are only needed while it starts.
        with unless_set(
            spark,
            STATE_STORE_CONFIG
            | {SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism)},
        ):
            return writer.trigger(**trigger).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.result()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch across multiple writes so that its stateful operators run only once."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
