"""Replay a stored table as a stream in its original delivery order."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.plans.scratch import create_scratch_folder
from tallymill.sources import filesystem
from tallymill.streaming.runner import RunningStream, StreamOptions

# Process each replayed batch as soon as it is available.
NO_DELAY_OPTIONS = StreamOptions(interval="0 seconds")


class Replay:
    """Publishes a table's files in ascending ``batch_no`` order, one complete batch at a time.

    Read them through ``stream`` or with any reader of the ``source`` glob. If ``json_columns`` is
    given, those columns are written as JSON Lines instead of Parquet. Each batch is published
    atomically by renaming its directory, so the scratch directory must be on a file system with
    atomic renames.
    """

    def __init__(self, df: DataFrame, json_columns: Sequence[Column] = ()):
        self._table = df
        self._spark = df.sparkSession
        self._folder = create_scratch_folder(self._spark, "replay")
        self._format = "json" if json_columns else "parquet"
        staged_df = df.select(*(json_columns or ["*"]), F.col("batch_no").alias("step"))
        staged_df.write.partitionBy("step").save(
            f"{self._folder.path}/waiting", self._format
        )
        filesystem.make_folder(self._spark, f"{self._folder.path}/arrived")
        self.source = f"{self._folder.path}/arrived/*"
        reader = self._spark.readStream.schema(staged_df.drop("step").schema)
        self.stream = reader.load(self.source, self._format)

    def steps(self, *consumers: RunningStream) -> Iterator[int]:
        """Publish batches in order, yielding each ``batch_no`` once it has been processed."""
        pending_paths = filesystem.find(
            self._spark, f"{self._folder.path}/waiting", "step=*"
        )
        for batch_no in sorted(
            int(re.findall(r"step=(-?\d+)", path)[-1]) for path in pending_paths
        ):
            self._folder.move(f"waiting/step={batch_no}", f"arrived/{batch_no}")
            for consumer in consumers:
                consumer.catch_up()
            yield batch_no

    def empty_step(self, consumer: RunningStream) -> None:
        """Publish an empty batch so the stream emits results finalized by the previous one."""
        self._table.limit(0).write.save(f"{self._folder.path}/empty", self._format)
        self._folder.move("empty", "arrived/empty")
        consumer.catch_up()

    def run(self, consumer: RunningStream) -> DataFrame:
        """Replay all batches, stop the stream and return its output table."""
        with consumer:
            for _ in self.steps(consumer):
                pass
        return consumer.read()

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.remove()
