"""Size thresholds for choosing execution plans. Each is a session config; none affects results."""

import math
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallymill.session import get_shuffle_partitions


class Limit(NamedTuple):
    """A numeric session config and its default value."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default if it is unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum Parquet size, in bytes, of a table to broadcast.
BROADCAST_BYTES = Limit("spark.tallymill.broadcastBytes", 16 * 1024 * 1024)
# Maximum rows in a table to broadcast, since Parquet can compress many rows into a few bytes.
BROADCAST_ROWS = Limit("spark.tallymill.broadcastRows", 1_000_000)
# Maximum number of graph edges per task.
EDGES_PER_TASK = Limit("spark.tallymill.taskLinks", 1_000_000)
# Approximate bytes scanned to look up a single key in a keyed table.
BUCKET_BYTES = Limit("spark.tallymill.bucketBytes", 64 * 1024 * 1024)
# Minimum row count for a group to be worth splitting.
MIN_SLICE_ROWS = Limit("spark.tallymill.minSliceRows", 20_000)
# Approximate limit on the items of one group collected into a single array.
CHUNK_ITEMS = Limit("spark.tallymill.chunkItems", 1024)
# Approximate number of item pairs a task counts when reducing a block of items.
BLOCK_PAIRS = Limit("spark.tallymill.blockPairs", 4_000_000)
# Approximate number of items a task holds when comparing whole sets pairwise.
TILE_ITEMS = Limit("spark.tallymill.tileItems", 8_000_000)

# Expected number of rows sampled from a group that is just large enough to be split.
SAMPLES_PER_SLICE = 20


def task_count(spark: SparkSession, total_work: float, work_per_task: float) -> int:
    """Return the number of tasks for a workload, capped at the session's shuffle partitions."""
    return max(
        1, min(math.ceil(total_work / work_per_task), get_shuffle_partitions(spark))
    )
