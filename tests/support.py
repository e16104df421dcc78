"""Helpers for comparing results."""

import contextlib
import csv
import io
import math
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallymill.plans import limits

# Force large-scale code paths on small inputs: split groups and disable broadcast joins.
LARGE_SCALE_PLAN_CONF = {
    limits.MIN_SLICE_ROWS.key: 2,
    limits.CHUNK_ITEMS.key: 4,
    limits.BLOCK_PAIRS.key: 40,
    limits.EDGES_PER_TASK.key: 3,
    limits.BUCKET_BYTES.key: 4000,
    limits.BROADCAST_BYTES.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        # Scale by pi to move round numbers off rounding boundaries, where float error alters the key.
        return (2,) if math.isnan(value) else (1, float(f"{value * math.pi:.9e}"))
    return (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-7)
    return left == right


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, converting decimals to floats."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(map(_normalize_value, collected), key=_sort_key)


def assert_rows(actual, expected) -> None:
    """Assert that two DataFrames or lists have equal rows in any order, within float tolerance."""
    actual, expected = (
        (
            rows(data)
            if isinstance(data, DataFrame)
            else sorted(map(_normalize_value, data), key=_sort_key)
        )
        for data in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert (
        not mismatches
    ), f"{len(actual)} rows against {len(expected)}, first: {mismatches[0]}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: Path | str) -> None:
    """Assert that a DataFrame's columns, types and rows match the reference SQL result."""
    expected = run_sql(sql, data_dir)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_rows(df.toArrow().to_pylist(), expected.to_pylist())


def write_lines(path: Path, lines: Iterable[str]) -> str:
    """Write a text file, creating parent directories, and return its path.

    The write is atomic, so streaming readers never see a partial file.
    """
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(temp_path.rename(path))


def part_files(output_dir: Path | str) -> list[Path]:
    """Return the part files in an output directory, sorted by name."""
    return sorted(Path(output_dir).glob("part-*"))


def output_lines(output_dir: Path | str) -> list[str]:
    """Read all lines from an output directory's part files, in order."""
    return [
        line
        for part in part_files(output_dir)
        for line in part.read_text("utf-8").splitlines()
    ]


def output_records(output_dir: Path | str) -> list[dict[str, str]]:
    """Read all records from a CSV output directory, in order, using csv.DictReader."""
    texts = [part.read_bytes().decode() for part in part_files(output_dir)]
    return [
        record
        for text in texts
        for record in csv.DictReader(io.StringIO(text, newline=""))
    ]


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def delete_last_commit(stream_path: Path | str) -> None:
    """Delete the latest commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = Path(stream_path, "checkpoint", "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
