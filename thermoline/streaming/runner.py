"""Read tables as streams and apply each micro-batch to a store exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from thermoline.schemas import SCHEMAS
from thermoline.sources.files import Folder
from thermoline.sources.raw import Sources
from thermoline.sources.scratch import scratch_path, scratch_scope
from thermoline.sources.store import TableStore

# Maximum files per micro-batch. If unset, a batch includes all available files.
FILES_PER_BATCH_SETTING = "spark.thermoline.stream.maxFilesPerBatch"


def read_stream(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read `<root>/<table>.parquet` as a file stream, validating the schema of any existing files."""
    if not Folder(spark, root).has(f"{table}.parquet"):
        raise FileNotFoundError(
            f"{root} has no {table}.parquet in which files could arrive."
        )
    sources = Sources(spark, root)
    if Folder(spark, root).size(f"{table}.parquet"):
        sources.verified([table])
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch := spark.conf.get(FILES_PER_BATCH_SETTING, None):
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob lets the path be a single file or a directory. The large maxFileAge keeps old files from being skipped.
    return reader.option("maxFileAge", "36500d").parquet(f"{root}/{{{table}.parquet}}")


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the `step` function that applies each micro-batch to a store."""

    stream: DataFrame
    step: Callable[[TableStore, DataFrame], object]

    def start(self, destination: str, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '1 minute'), or an available-now trigger if unset.

        The batch ID is committed with the tables. When Spark replays the last batch after a restart, it is either
        skipped or applied to the same state as on the previous attempt.
        """
        writer = self.stream.writeStream.option(
            "checkpointLocation", f"{destination}/_checkpoint"
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.foreachBatch(
            lambda batch, batch_id: self._apply(destination, batch, batch_id)
        ).start()

    def catch_up(self, destination: str | None = None) -> TableStore:
        """Process all available files and return the store. Tables are created even if there are no input files."""
        spark = self.stream.sparkSession
        destination = destination or scratch_path(spark, "stream")
        self.start(destination).awaitTermination()
        if "last_batch" not in TableStore(spark, destination).notes:
            self._apply(
                destination, spark.createDataFrame([], self.stream.schema).limit(0), -1
            )
        return TableStore(spark, destination)

    def _apply(self, destination: str, batch: DataFrame, batch_id: int) -> None:
        store = TableStore(self.stream.sparkSession, destination)
        if "last_batch" in store.notes and batch_id <= store.notes["last_batch"]:
            return
        with scratch_scope(store.spark):
            self.step(store, batch)
        store.publish(last_batch=batch_id)
