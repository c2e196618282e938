"""Run a streaming query from its checkpoint in the lake."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chesslake.scratch import workspace
from chesslake.session import tuned_file_listing, overridden, get_int_setting
from chesslake.sources.folders import exists
from chesslake.sources.lake import Lake
from chesslake.sources.versions import Batch

# Spark writes one state store per shuffle partition in every micro-batch, and these hold only small
# aggregates. The batch handler still uses the session's own shuffle partition count.
_STATE_STORE_PARTITIONS = 8


@dataclass(frozen=True)
class Stream:
    """A streaming source and its micro-batch handler, checkpointed in the lake under ``name``."""

    lake: Lake
    name: str
    source: DataFrame
    process: Callable[[DataFrame, Batch], None]
    output_mode: str = "append"

    def start(self, **trigger) -> StreamingQuery:
        """Start the query from its last checkpoint, with a trigger such as ``processingTime``."""
        checkpoint_dir = self._checkpoint()
        num_state_partitions = get_int_setting(
            self.lake.spark, "stateStores", _STATE_STORE_PARTITIONS
        )
        with overridden(
            self.source.sparkSession,
            {"spark.sql.shuffle.partitions": num_state_partitions},
        ):
            return (
                self.source.writeStream.foreachBatch(self._process_batch)
                .outputMode(self.output_mode)
                .option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )

    def run(self, **trigger) -> None:
        """Like :meth:`start`, but block until the query terminates."""
        with tuned_file_listing(self.lake.spark):
            self.start(**trigger).awaitTermination()

    def catch_up(self) -> None:
        """Process all available data, then stop. This is the entry point for scheduled runs."""
        self.run(availableNow=True)

    def _checkpoint(self) -> str:
        checkpoint_dir = self.lake.stream_checkpoint(self.name)
        # Without its checkpoint, the stream would reprocess every file under new batch IDs.
        if not exists(self.lake.spark, checkpoint_dir):
            for name, table in self.lake.tables().items():
                if self.name in table.version().batches:
                    raise FileNotFoundError(
                        f"{checkpoint_dir} is gone, but {name} has taken its batches"
                    )
        return checkpoint_dir

    def _process_batch(self, df: DataFrame, batch_id: int) -> None:
        # Each query start clones the session, and the clone recompiles its code and starts new
        # Python workers. Avoid this by passing the batch to the lake's session via a global view.
        spark = self.lake.spark
        view_name = f"batch_{uuid.uuid4().hex}"
        df.createGlobalTempView(view_name)
        try:
            batch_df = spark.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)
        with workspace(spark):
            self.process(batch_df, Batch(self.name, batch_id))
