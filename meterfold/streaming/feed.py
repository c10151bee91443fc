"""Stream incoming files and process them in labelled micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterfold.schemas import conform_to_schema
from meterfold.sources.lines import assign_line_ids, with_file_metadata
from meterfold.sources.paths import StoragePath
from meterfold.sources.scratch import scratch_scope

BatchHandler = Callable[[DataFrame, str], None]

# Number of line IDs reserved for each text micro-batch: enough for 69 billion lines in each of
# 134 million batches.
_IDS_PER_BATCH = 2**36


@dataclass(frozen=True)
class Feed:
    """A landing directory and the checkpoint of one streaming job that reads it.

    Files are Parquet, or raw text lines if ``text`` is set. They are read in modification time
    order, at most ``files_per_batch`` per micro-batch. With a trigger ``interval`` such as
    ``"1 minute"``, the job runs until stopped; otherwise it processes the available files and
    returns.
    """

    location: str
    checkpoint: str
    files_per_batch: int | None = None
    interval: str | None = None
    text: bool = False

    def each_batch(
        self, spark: SparkSession, schema: StructType, handler: BatchHandler
    ) -> None:
        """Call ``handler`` with each micro-batch and a label that is stable across replays.

        Text lines get IDs that increase in delivery order and are also stable across replays.
        A new checkpoint resets the IDs, so a table that stores them must keep its checkpoint.
        A batch that exceeds its ID range fails before anything is written.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.text:
                numbered_df = assign_line_ids(
                    batch_df, batch_id * _IDS_PER_BATCH, _IDS_PER_BATCH
                )
                batch_df = conform_to_schema(numbered_df, schema, self.location)
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            handler(batch_df, f"{query_id}_{batch_id}")

        self.run(self.read(spark, schema), process_batch)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the files as a stream with a declared schema. Text lines have no IDs yet."""
        reader = spark.readStream
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = StoragePath(spark, self.location)
        # File streams require a directory or glob, so express a single file as a glob.
        input_path = str(path.parent / f"{{{path.name}}}" if path.is_file() else path)
        if self.text:
            return with_file_metadata(
                reader.option("recursiveFileLookup", True).text(input_path)
            )
        return reader.schema(schema).parquet(input_path)

    def run(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Run a stream with this source's checkpoint, freeing scratch space after each batch."""

        def write_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(stream_df.sparkSession):
                write_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(write_in_scratch_scope)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
