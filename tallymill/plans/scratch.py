"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table survives the loss of any executor, cuts the lineage, lets later steps read only the
columns they need, and has a measured size on which to base the choice of a join.
"""

import copy
import functools
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.limits import task_count
from tallymill.sources.filesystem import ManagedFolder, size_in_bytes

_run_folders: dict[tuple[str, str], ManagedFolder] = {}
_scoped_tables: ContextVar[list["ScratchTable"] | None] = ContextVar(
    "scoped_tables", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create an empty scratch folder that is removed when the application exits."""
    root = get_checkpoint_folder(spark)
    run_key = (spark.sparkContext.applicationId, root)
    if run_key not in _run_folders:
        _run_folders[run_key] = ManagedFolder(
            spark, f"{root}/tallymill-{uuid.uuid4().hex}"
        )
        _run_folders[run_key].remove_at_exit()
    return ManagedFolder(
        spark, f"{_run_folders[run_key].path}/{label}-{uuid.uuid4().hex[:12]}"
    )


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return the path of a new scratch folder."""
    return create_scratch_folder(spark, label).path


@contextmanager
def temporary_path(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield the path of a scratch folder that is removed when the ``with`` block exits."""
    folder = create_scratch_folder(spark, label)
    try:
        yield folder.path
    finally:
        folder.remove()


class TableSize(NamedTuple):
    """A table's row count and the estimated uncompressed size of its variable-length columns."""

    rows: int
    variable_bytes: int


class ScratchTable:
    """A DataFrame materialized to Parquet and read back as ``rows``."""

    def __init__(self, df: DataFrame):
        self._spark = df.sparkSession
        self._folder = create_scratch_folder(self._spark, "table")
        _register_in_scope(self)
        df.write.mode("append").parquet(self._folder.path)
        self.rows = self._spark.read.schema(df.schema).parquet(self._folder.path)
        self.extent = functools.cache(functools.partial(_measure_size, self.rows))

    def select(self, *columns: Column | str) -> "ScratchTable":
        """Return a projected view backed by the same files."""
        view = copy.copy(self)
        view.rows = self.rows.select(*columns)
        return view

    def where(self, condition: Column) -> "ScratchTable":
        """Return a filtered view of the same files. Size statistics still cover the full table."""
        view = copy.copy(self)
        view.rows = self.rows.where(condition)
        return view

    def size_in_bytes(self) -> int:
        """Return the total size of the table's files."""
        return size_in_bytes(self._spark, self._folder.path)

    def task_count(self, bytes_per_task: int) -> int:
        """Return a task count for work that is far more expensive than its input size suggests."""
        return task_count(self._spark, self.size_in_bytes(), bytes_per_task)

    def discard(self) -> None:
        """Delete the table's files early, e.g. to free the previous iteration's output."""
        self._folder.remove()


def _measure_size(rows: DataFrame) -> TableSize:
    """Count the rows and estimate the bytes in string, binary, array and map columns."""
    row_bytes = F.lit(0)
    for index, (_, dtype) in enumerate(rows.dtypes):
        if dtype in ("string", "binary"):
            row_bytes += F.zeroifnull(F.octet_length(rows[index])).cast("long")
        elif dtype.startswith(("array", "map")):
            row_bytes += 8 * F.greatest(F.size(rows[index]), F.lit(0)).cast("long")
    return TableSize(*rows.agg(F.count("*"), F.zeroifnull(F.sum(row_bytes))).first())


def _register_in_scope(table: ScratchTable) -> None:
    if (scope := _scoped_tables.get()) is not None:
        scope.append(table)


def ensure_materialized(table: DataFrame | ScratchTable) -> ScratchTable:
    """Materialize a DataFrame, or return an existing ``ScratchTable`` unchanged."""
    return table if isinstance(table, ScratchTable) else ScratchTable(table)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly materialize a DataFrame so that downstream steps can reuse the result."""
    return ScratchTable(df).rows


@contextmanager
def scratch_scope() -> Iterator[list[ScratchTable]]:
    """Delete the scratch tables created inside a ``with`` block when it exits.

    Use it when all results are written before exit, such as in one step of a long-running stream.
    """
    tables: list[ScratchTable] = []
    token = _scoped_tables.set(tables)
    try:
        yield tables
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.discard()


def stores_result(compute: Callable[..., DataFrame]) -> Callable[..., ScratchTable]:
    """Decorate a function to materialize its result and delete its intermediate scratch tables."""

    @functools.wraps(compute)
    def wrapper(*args, **kwargs) -> ScratchTable:
        with scratch_scope() as tables:
            result = ScratchTable(compute(*args, **kwargs))
            tables.remove(result)
        _register_in_scope(result)
        return result

    return wrapper
