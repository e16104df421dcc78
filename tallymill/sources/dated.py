"""A date-partitioned table with batch appends and small-file compaction."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallymill.sources import filesystem
from tallymill.sources.versioned import ManifestTable

ROWS_PER_FILE = 1_000_000

# The value Spark uses in partition directory names when the date is null.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DatePartitionedTable(ManifestTable):
    """A Parquet table under ``step=N/DATE_COLUMN=DATE`` with a manifest of active directories.

    Compaction commits atomically via the manifest, so an interruption leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, date_column: str):
        super().__init__(spark, path, schema)
        self._date = date_column

    def append(self, batch_no: int, df: DataFrame) -> None:
        """Append a batch as new files, unless it has already been committed."""
        manifest = self._manifest()
        step = self.next_step()
        batches = manifest.get("batches", [])
        steps_by_date = manifest.get("dates", {})
        if batch_no not in batches:
            updates = {
                date: [*steps_by_date.get(date, []), step]
                for date in self._write_dates(step, df)
            }
            self._publish(step, [*batches, batch_no], steps_by_date | updates)

    def read(self) -> DataFrame:
        """Read all rows. Filtering on the date column prunes partitions."""
        return self._read_dates(self._manifest().get("dates", {}))

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
        """Rewrite partitions whose files are on average less than half full and return their dates.

        Row counts and checksums must match before the new files replace the old ones.
        """
        manifest = self._manifest()
        step = self.next_step()
        steps_by_date = manifest.get("dates", {})
        partition_stats = self._per_date(
            steps_by_date, F.count_distinct("_metadata.file_path")
        )
        target_file_counts = {
            date: math.ceil(row_count / rows_per_file)
            for date, row_count, file_count in partition_stats
            if file_count > math.ceil(2 * row_count / rows_per_file)
        }
        if not target_file_counts:
            return []

        old_steps = {date: steps_by_date[date] for date in target_file_counts}
        new_steps = {date: [step] for date in target_file_counts}
        self._write_dates(
            step, self._dealt_to_files(self._read_dates(old_steps), target_file_counts)
        )
        checksum = F.sum(F.xxhash64(*self.schema.names).cast("decimal(38,0)"))
        if self._per_date(old_steps, checksum) != self._per_date(new_steps, checksum):
            raise OSError(
                f"the new files of {self.path} differ from the old ones, which stay"
            )
        self._publish(step, manifest["batches"], steps_by_date | new_steps)
        for date, steps in old_steps.items():
            for managed_folder in filter(None, map(self._made_in_this_run.get, steps)):
                managed_folder.remove(f"{self._date}={date}")
        return list(target_file_counts)

    def retired_folders(self) -> list[str]:
        """List unreferenced directories from earlier runs, which are left for manual cleanup."""
        active_folders = self._folders(self._manifest().get("dates", {}))
        all_folders = filesystem.find(self.spark, self.path, f"step=*/{self._date}=*")
        return sorted(
            set(all_folders)
            - {filesystem.qualify_path(self.spark, folder) for folder in active_folders}
        )

    def _publish(
        self, step: int, batches: list[int], steps_by_date: dict[str, list[int]]
    ) -> None:
        active_steps = {
            active_step for steps in steps_by_date.values() for active_step in steps
        }
        self._commit(step, {"batches": batches, "dates": steps_by_date}, active_steps)

    def _folders(self, steps_by_date: Mapping[str, Sequence[int]]) -> list[str]:
        return [
            f"{self._folder(step)}/{self._date}={date}"
            for date in steps_by_date
            for step in steps_by_date[date]
        ]

    def _read_dates(self, steps_by_date: Mapping[str, Sequence[int]]) -> DataFrame:
        return self._read_folders(
            self._folders(steps_by_date), basePath=self.path
        ).drop("step")

    def _write_dates(self, step: int, df: DataFrame) -> list[str]:
        writer = self._conformed(df).write.option("partitionOverwriteMode", "static")
        writer.mode("overwrite").partitionBy(self._date).parquet(self._claim(step))
        written_folders = filesystem.find(
            self.spark, self._folder(step), f"{self._date}=*"
        )
        return [folder.rpartition("=")[2] for folder in written_folders]

    def _date_name(self) -> Column:
        return F.coalesce(F.col(self._date).cast("string"), F.lit(_NULL_DATE_PARTITION))

    def _per_date(
        self, steps_by_date: Mapping[str, Sequence[int]], agg_expr: Column
    ) -> list[Row]:
        """Collect the partition value, row count and ``agg_expr`` result for each date."""
        if not steps_by_date:
            return []
        grouped = self._read_dates(steps_by_date).groupBy(self._date_name())
        return sorted(grouped.agg(F.count("*"), agg_expr).collect())

    def _dealt_to_files(
        self, df: DataFrame, target_file_counts: Mapping[str, int]
    ) -> DataFrame:
        """Repartition into one Spark partition per output file.

        Rows are hashed by source file and row index so that duplicates do not cause skew.
        """
        map_entries, num_partitions = [], 0
        for date, file_count in target_file_counts.items():
            map_entries += [F.lit(date), F.lit([num_partitions, file_count])]
            num_partitions += file_count
        offset_and_count = F.create_map(*map_entries)[self._date_name()]
        partition_id = offset_and_count[0] + F.pmod(
            F.xxhash64("_metadata.file_path", "_metadata.row_index"),
            offset_and_count[1],
        )
        return df.withColumn("_file", partition_id.cast("int")).repartitionById(
            num_partitions, "_file"
        )
