"""Tests for scratch storage and incrementally updated tables."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tallymill.cli import main
from tallymill.jobs.sensors import ReadingArchive
from tallymill.plans import scratch
from tallymill.plans.limits import BUCKET_BYTES
from tallymill.queries import loads, retail, segments, sensor_streams
from tallymill.session import overridden
from tallymill.sources import filesystem
from tallymill.sources.dated import DatePartitionedTable
from tallymill.sources.filesystem import ManagedFolder
from tallymill.sources.keyed import KeyedTable
from tallymill.sources.tables import stream_table
from tallymill.sources.versioned import RETAINED_SNAPSHOTS, LogTable, SnapshotTable
from tests.odd_tables import write_table
from tests.support import assert_rows, rows, write_lines


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def make_stub_session(master: str):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark):
    files = get_input_files(scratch.materialize(spark.range(3)))
    assert files
    assert all(
        file.is_relative_to(spark.conf.get("spark.checkpoint.dir")) for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(make_stub_session(master))


def test_local_session_defaults_to_local_checkpoint_dir():
    assert scratch.get_checkpoint_folder(make_stub_session("local[8]")).startswith(
        "file:"
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_files = get_input_files(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope():
        scoped_files = get_input_files(scratch.materialize(spark.range(3)))
    assert all(file.exists() for file in unscoped_files)
    assert not any(file.exists() for file in scoped_files)


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_failed_update_preserves_last_snapshot_and_can_be_retried(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert rows(table.read()) == []
    table.update(0, lambda df: df.union(spark.range(2)))
    with pytest.raises(Exception, match="interrupted"):
        table.update(1, lambda df: df.withColumn("id", F.raise_error("interrupted")))
    assert rows(table.read()) == [(0,), (1,)]

    for _ in range(2):
        table.update(1, lambda df: df.withColumn("id", df.id + 10))
    assert rows(table.read()) == [(10,), (11,)]


def test_only_snapshots_from_current_run_are_pruned(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id bigint").update(0, lambda df: df)
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for step in range(1, RETAINED_SNAPSHOTS + 3):
        table.update(step, lambda df: df)
    assert table.steps() == [0, *range(3, RETAINED_SNAPSHOTS + 3)]


def test_replayed_batch_overwrites_its_log_rows(spark, tmp_path):
    log = LogTable(spark, str(tmp_path), "id bigint")
    for step, value in [(0, 1), (10, 2), (10, 3)]:
        log.write(step, spark.range(value, value + 1))
    assert rows(log.read()) == [(1,), (3,)]
    assert rows(log.read(before=10)) == [(1,)]


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "sensor_drops")


def make_totals_table(spark, table_dir) -> KeyedTable:
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    return KeyedTable(spark, str(table_dir), "id bigint, n bigint", ["id"], sum_by_id)


def make_unit_counts_df(spark, start, stop):
    return spark.range(start, stop, numPartitions=1).withColumn("n", F.lit(1))


def test_small_updates_to_large_table_have_bounded_cost(spark, tmp_path, monkeypatch):
    find_calls, original_find = [], filesystem.find
    monkeypatch.setattr(
        filesystem,
        "find",
        lambda *args: find_calls.append(args) or original_find(*args),
    )
    totals = make_totals_table(spark, tmp_path)
    totals.add(0, make_unit_counts_df(spark, 0, 200_000))
    for step in range(1, 51):
        find_calls.clear()
        totals.add(step, make_unit_counts_df(spark, step, step + 5))
        assert len(find_calls) <= 8
        assert totals.size_in_bytes([step]) < totals.size_in_bytes([0]) / 100
        assert len(list(tmp_path.iterdir())) <= RETAINED_SNAPSHOTS + 8
    reopened_table = make_totals_table(spark, tmp_path)
    assert rows(reopened_table.read().agg(F.count("*"), F.sum("n"))) == [
        (200_000, 200_250)
    ]


def test_lookup_prunes_buckets_and_can_read_previous_version(spark, tmp_path):
    totals = make_totals_table(spark, tmp_path)
    key_df = make_unit_counts_df(spark, 7, 8)
    with overridden(spark, {BUCKET_BYTES.key: 10_000}):
        totals.add(0, scratch.ScratchTable(make_unit_counts_df(spark, 0, 30_000)))
    for _ in range(2):
        totals.add(1, key_df, note="second")
    assert (rows(totals.lookup(key_df)), totals.note()) == ([(7, 2)], "second")
    assert rows(totals.lookup(key_df, before=1)) == [(7, 1)]
    assert (
        len(get_input_files(totals.lookup(key_df))),
        len(get_input_files(totals.read())),
    ) == (2, 17)


@pytest.mark.parametrize(
    "query, table, row",
    [
        (retail.customer_summary_refresh, "invoice_lines", lambda n: (*[None] * 8, n)),
        (segments.loyalty_stream, "invoice_lines", lambda n: (*[None] * 8, n)),
        (
            sensor_streams.sensor_latest_reading_stream,
            "sensor_readings",
            lambda n: ("", 0, "", n),
        ),
        (loads.product_summary_stream, "order_drops", lambda n: (n, n, "f", "")),
    ],
)
def test_each_input_batch_is_processed_separately(
    spark, tmp_path, monkeypatch, query, table, row
):
    write_table(tmp_path, table, [row(batch_no) for batch_no in (1, 2, 3)])
    monkeypatch.setitem(query.__globals__, "scratch_path", lambda *_: f"{tmp_path}/out")
    query(spark, str(tmp_path))
    assert {folder.name for folder in tmp_path.rglob("step=*")} == {
        "step=0",
        "step=1",
        "step=2",
    }


def test_compaction_validates_output_and_rewrites_only_fragmented_partitions(
    spark, tmp_path, monkeypatch
):
    def list_file_partition_values():
        return sorted(file.parent.name[4:] for file in tmp_path.rglob("part-*"))

    schema = "id int, day date"
    fragmented_date = date(2024, 1, 1)
    single_file_date = date(2024, 1, 2)
    batches = [[(1, fragmented_date), (None, None)]] * 3 + [[(2, single_file_date)]]
    table = DatePartitionedTable(spark, str(tmp_path), schema, "day")
    for batch_no in (0, 1, 2, 3, 1):
        table.append(batch_no, spark.createDataFrame(batches[batch_no], schema))
    untouched_files = list(tmp_path.rglob(f"day={single_file_date}/part-*"))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="differ"):
        patch.setattr(
            DatePartitionedTable,
            "_dealt_to_files",
            lambda _, df, files: df.replace(1, 9),
        )
        table.compact()
    assert_rows(
        DatePartitionedTable(spark, str(tmp_path), schema, "day").read(),
        sum(batches, []),
    )

    assert len(table.compact()) == 2 and table.compact() == []
    assert_rows(table.read(), sum(batches, []))
    assert list_file_partition_values() == [
        str(fragmented_date),
        str(single_file_date),
        "__HIVE_DEFAULT_PARTITION__",
    ]
    assert list(tmp_path.rglob(f"day={single_file_date}/part-*")) == untouched_files


def test_compaction_reports_but_keeps_obsolete_files_from_earlier_runs(
    spark, tmp_path, capsys
):
    source = write_lines(
        tmp_path / "in.json", ['{"timestamp": "2024-01-01 10:00"}'] * 20
    )
    for batch_no in "1234":
        main(
            ["archive-readings", source, f"{tmp_path}/archive", "--batch-no", batch_no]
        )
    main(["compact-readings", f"{tmp_path}/archive", "--rows-per-file", "60"])
    _, *obsolete_folders = capsys.readouterr().out.splitlines()
    assert [Path(urlparse(folder).path).is_dir() for folder in obsolete_folders] == [
        True
    ] * 4
    overview_df = ReadingArchive(spark, f"{tmp_path}/archive").overview()
    assert rows(overview_df) == [(date(2024, 1, 1), 80, 0, 4, None, 2)]
