"""Replay a recorded topic through a streaming job, one time window at a time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ticklake.functions.clock import floor_to
from ticklake.schemas import MESSAGE_SCHEMA
from ticklake.sources.files import Folder
from ticklake.workspace import make_temp_path


def arrival_slot_start(slot_seconds: int) -> Column:
    """Return a message's arrival time in epoch seconds, floored to ``slot_seconds``."""
    return floor_to(F.unix_seconds("appended_at"), slot_seconds)


class Replay:
    """Replays messages as one micro-batch per integer ``batch_col`` value, in ascending order.

    Each batch runs as a separate query that starts only once all its files are in place, so
    results do not depend on the file system's rename semantics or listing order.
    """

    def __init__(self, df: DataFrame, batch_col: Column):
        spark = df.sparkSession
        path = make_temp_path(spark, "replay")
        df.withColumn("batch", batch_col).write.partitionBy("batch").parquet(
            f"{path}/waiting"
        )
        self._folder = Folder(spark, path)
        self._folder.create("due")
        batch_dirs = self._folder.find("waiting/batch=*")
        self.waiting = sorted(
            int(batch_dir.partition("=")[2]) for batch_dir in batch_dirs
        )
        reader = spark.readStream.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        self._messages = reader.parquet(f"{path}/due")

    def play(
        self,
        start_query: Callable[[DataFrame], StreamingQuery],
        batches: int | None = None,
    ) -> None:
        """Replay up to ``batches`` batches (default: all), each resuming the job's checkpoint."""
        for batch in self.waiting[:batches]:
            self._folder.rename(f"waiting/batch={batch}", f"due/{batch}")
            self.waiting.remove(batch)
            query = start_query(self._messages)
            try:
                query.processAllAvailable()
            finally:
                query.stop()
