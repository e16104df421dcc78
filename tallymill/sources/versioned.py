"""Parquet tables versioned by numbered steps, such as micro-batches or refreshes.

Each step writes its own directory, which becomes visible only once its commit marker exists. An
interrupted step therefore leaves the table readable, and retries are idempotent. A table supports
one writer at a time.
"""

import json
import math
import re
from collections import deque
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.sources import filesystem

# Retain recently superseded snapshots because readers may still be scanning them.
RETAINED_SNAPSHOTS = 10


class VersionedTable:
    """Base class for versioned tables. A writer prunes only the directories it created."""

    _MARKER = filesystem.SUCCESS_MARKER

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._made_in_this_run: dict[int, filesystem.ManagedFolder] = {}
        self._recently_used: deque[set[int]] = deque(maxlen=RETAINED_SNAPSHOTS)

    def steps(self) -> list[int]:
        """Return the committed steps in ascending order."""
        markers = filesystem.find(self.spark, self.path, f"step=*/{self._MARKER}")
        return sorted(int(re.findall(r"step=(\d+)", marker)[-1]) for marker in markers)

    def has_step(self, step: int) -> bool:
        """Return whether a step has been committed."""
        return filesystem.exists(self.spark, f"{self._folder(step)}/{self._MARKER}")

    def next_step(self) -> int:
        """Return the step number following the last committed step."""
        return max(self.steps(), default=-1) + 1

    def read_step(self, step: int) -> DataFrame:
        """Read the rows written by one step."""
        return self._read([step])

    def size_in_bytes(self, steps: Iterable[int]) -> int:
        """Return the total number of bytes written by the given steps."""
        return sum(
            filesystem.size_in_bytes(self.spark, self._folder(step)) for step in steps
        )

    def _folder(self, step: int) -> str:
        return f"{self.path}/step={step}"

    def _read(self, steps: list[int]) -> DataFrame:
        return self._read_folders([self._folder(step) for step in steps])

    def _read_folders(self, paths: list[str], **options: str) -> DataFrame:
        if not paths:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*nulls).limit(0)
        return self.spark.read.schema(self.schema).options(**options).parquet(*paths)

    def _conformed(self, df: DataFrame) -> DataFrame:
        casts = (
            f"CAST(`{f.name}` AS {f.dataType.simpleString()})" for f in self.schema
        )
        return df.selectExpr(*casts)

    def _write(self, step: int, df: DataFrame) -> None:
        self._conformed(df).write.mode("overwrite").parquet(self._folder(step))

    def _claim(self, step: int) -> str:
        """Return a step's directory, taking ownership unless an earlier attempt created it."""
        if not filesystem.exists(self.spark, self._folder(step)):
            self._made_in_this_run[step] = filesystem.ManagedFolder(
                self.spark, self._folder(step)
            )
        return self._folder(step)

    def _prune(self, in_use: Iterable[int]) -> None:
        """Delete directories created by this writer that no retained snapshot references."""
        self._recently_used.append(set(in_use))
        for step in self._made_in_this_run.keys() - set().union(*self._recently_used):
            self._made_in_this_run.pop(step).remove()


class LogTable(VersionedTable):
    """A table to which each step appends rows."""

    def write(self, step: int, df: DataFrame) -> None:
        """Write a step's rows, overwriting any earlier attempt at that step."""
        self._write(step, df)

    def read(self, after: int = -1, before: float = math.inf) -> DataFrame:
        """Read all committed steps, or only those strictly between ``after`` and ``before``."""
        return self._read([step for step in self.steps() if after < step < before])


class SnapshotTable(VersionedTable):
    """A table in which each step writes a full snapshot."""

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, which is empty before the first step."""
        return self._read(self.steps()[-1:])

    def update(self, step: int, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to the latest snapshot and commit it. Committed steps are skipped."""
        if self.has_step(step):
            return
        snapshot = transform(self.read())
        self._claim(step)
        self._write(step, snapshot)
        self._prune([step])


class ManifestTable(VersionedTable):
    """A table whose data spans multiple step directories, listed in a per-step manifest.

    Writing the manifest commits the step. The writer caches it to avoid directory listings.
    """

    _MARKER = "_manifest.json"

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path, schema)
        self._written_last: dict | None = None

    def next_step(self) -> int:
        return self._manifest().get("step", -1) + 1

    def _manifest(self, before: float = math.inf) -> dict:
        """Return the latest manifest preceding step ``before``, or an empty dict if none exists."""
        if self._written_last and self._written_last["step"] < before:
            return self._written_last
        if prior_steps := [step for step in self.steps() if step < before]:
            path = f"{self._folder(prior_steps[-1])}/{self._MARKER}"
            return json.loads(filesystem.read_file(self.spark, path))
        return {}

    def _commit(self, step: int, metadata: dict, in_use: Iterable[int]) -> None:
        manifest = {"step": step, **metadata}
        path = f"{self._folder(step)}/{self._MARKER}"
        filesystem.create_file(self.spark, path, json.dumps(manifest).encode())
        self._written_last = manifest
        self._prune([step, *in_use])
