"""How a stream of arriving files is read and kept going."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class Pace:
    """When a stream runs and how much it takes at a time.

    Without ``interval`` it works through the files that are there and stops.
    With one, such as ``"1 minute"``, it looks for new files that often until the
    caller stops it.  ``files_per_batch`` limits how many files of each log one
    batch reads, so that a long backlog doesn't become one huge batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, schema: T.StructType, log_path: str) -> DataFrame:
        """A log of Parquet files as a stream."""
        reader = spark.readStream.schema(schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(log_path)

    def start(self, stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
              output_mode: str = "append") -> StreamingQuery:
        """Hand each batch to ``handle``; returns at once if the stream keeps running, else when it has ended."""
        trigger = {"processingTime": self.interval} if self.interval else {"availableNow": True}
        query = (
            stream.writeStream.foreachBatch(handle)
            .outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )
        if not self.interval:
            query.awaitTermination()
        return query


ONCE = Pace()
