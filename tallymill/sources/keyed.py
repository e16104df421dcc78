"""Parquet-backed keyed state for jobs and streams whose increments are small relative to history.

Each step writes only its own rows, as a run, and reads only the hash buckets for its keys. Recent
runs are compacted once their combined size reaches that of the preceding run, so both the run
count and write amplification grow logarithmically with the size of the history.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.limits import BUCKET_BYTES
from tallymill.plans.scratch import ScratchTable
from tallymill.sources import filesystem
from tallymill.sources.versioned import ManifestTable

_MIN_RUNS_TO_COMPACT = 4
_MAX_BUCKETS = 1 << 16


class _Run(NamedTuple):
    step: int
    size: int
    buckets: int


class KeyedTable(ManifestTable):
    """A table that supports lookups by ``keys`` and combines rows across steps with ``merge``.

    ``merge`` must give the same result however its input is batched, as sum and max do.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._keys, self._merge = list(keys), merge

    def add(
        self, step: int, rows: DataFrame | ScratchTable, note: object = None
    ) -> None:
        """Commit the next step's rows with ``note`` as JSON metadata. Committed steps are skipped.

        A ``ScratchTable`` has a known size and is bucketed immediately. A DataFrame is bucketed
        when its run is first compacted.
        """
        if self.has_step(step):
            return
        size = rows.size_in_bytes() if isinstance(rows, ScratchTable) else 0
        df = rows.rows if isinstance(rows, ScratchTable) else rows
        retained, to_compact = _split_runs_for_compaction(self._runs())
        size += sum(run.size for run in to_compact)
        bucket_bits = math.ceil(math.log2(max(size / BUCKET_BYTES.of(self.spark), 1)))
        num_buckets = min(1 << bucket_bits, _MAX_BUCKETS)

        merged = self._conformed(
            self._merge(self._conformed(df).union(self._rows(to_compact)))
        )
        run_dir = f"{self._claim(step)}/rows"
        if num_buckets == 1:
            merged.write.mode("overwrite").parquet(f"{run_dir}/bucket=0")
        else:
            bucketed = merged.withColumn("bucket", self._bucket(num_buckets))
            writer = bucketed.hint("rebalance", "bucket").write.partitionBy("bucket")
            writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet(
                run_dir
            )
        runs = [
            *retained,
            _Run(step, filesystem.size_in_bytes(self.spark, run_dir), num_buckets),
        ]
        self._commit(
            step, {"runs": runs, "note": note}, in_use=[run.step for run in runs]
        )

    def note(self) -> object:
        """Return the metadata committed with the latest step."""
        return self._manifest().get("note")

    def read(self) -> DataFrame:
        """Return the current merged contents of the table."""
        return self._merge(self._rows(self._runs()))

    def lookup(self, keys: DataFrame, before: float = math.inf) -> DataFrame:
        """Return the merged rows for the materialized ``keys`` from steps preceding ``before``."""
        return self._merge(
            self.nearby(keys, before).join(keys, self._keys, "left_semi")
        )

    def nearby(self, keys: DataFrame, before: float = math.inf) -> DataFrame:
        """Return the unmerged rows of every bucket that the materialized ``keys`` hash to."""
        runs = self._runs(before)
        max_buckets = max((run.buckets for run in runs), default=1)
        if max_buckets == 1:
            return self._rows(runs)
        matched_buckets = keys.select(self._bucket(max_buckets)).distinct().collect()
        return self._rows(runs, [bucket for (bucket,) in matched_buckets])

    def _bucket(self, num_buckets: int) -> Column:
        typed_keys = (F.col(key).cast(self.schema[key].dataType) for key in self._keys)
        return F.pmod(F.xxhash64(*typed_keys), F.lit(num_buckets))

    def _runs(self, before: float = math.inf) -> list[_Run]:
        return [_Run(*run) for run in self._manifest(before).get("runs", [])]

    def _rows(self, runs: list[_Run], bucket_ids: list[int] | None = None) -> DataFrame:
        paths = []
        for run in runs:
            selected = (
                range(run.buckets)
                if bucket_ids is None
                else {b % run.buckets for b in bucket_ids}
            )
            bucket_dirs = filesystem.find(
                self.spark, f"{self._folder(run.step)}/rows", "bucket=*"
            )
            paths += [
                path for path in bucket_dirs if int(path.rpartition("=")[2]) in selected
            ]
        return self._read_folders(paths)


def _split_runs_for_compaction(runs: list[_Run]) -> tuple[list[_Run], list[_Run]]:
    """Split runs into those to retain and those to compact.

    Compaction starts at the first run that is no larger than all later runs combined, and must
    cover at least ``_MIN_RUNS_TO_COMPACT`` runs.
    """
    for start in range(len(runs) - _MIN_RUNS_TO_COMPACT + 1):
        if runs[start].size <= sum(run.size for run in runs[start + 1 :]):
            return runs[:start], runs[start:]
    return runs, []
