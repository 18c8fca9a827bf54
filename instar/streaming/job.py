"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession

from instar.runtime.session import overridden


class StreamJob(ABC):
    """Applies a stream to the tables under `location`, which also holds the stream's checkpoint.

    On restart, Spark replays the unfinished micro-batch with the same batch id. `apply` must therefore be
    idempotent, completing the batch without applying any change twice.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply the micro-batch identified by `batch_id`."""

    def consume(
        self,
        stream_df: DataFrame,
        interval: str | None = None,
        conf: dict[str, str] | None = None,
    ) -> None:
        """Process all available data and return, or keep running if given a trigger `interval` such as "1 minute"."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.location}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
        )
        # A streaming query keeps the configuration it was started with.
        with overridden(stream_df.sparkSession, conf or {}):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
