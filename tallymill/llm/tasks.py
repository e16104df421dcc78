"""Helpers for running this package's NumPy code in Spark tasks on size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.scratch import scratch_path
from tallymill.sources.filesystem import create_file, qualify_path

# Approximate bytes of text a task processes per batch. A longer text fills a batch by itself.
BATCH_BYTES = 2 * 1024 * 1024
_BYTES_PER_ROW = 256
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_app_ids: set[str] = set()


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this package's code on its executors.

    Caps the Arrow batch size unless the session already sets a limit. With Spark's default, each
    task would buffer several copies of a 64 MB batch of text outside the JVM heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship the package to executors once, unless it already runs from a ``--py-files`` archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = qualify_path(
        spark, f"{scratch_path(spark, 'code')}/{package_dir.name}-tasks.zip"
    )
    create_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_app_ids.add(spark.sparkContext.applicationId)


def well_formed(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 sequences, which Spark strings may contain, with U+FFFD."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        repaired = [
            None if raw is None else raw.decode(errors="replace") for raw in raw_texts
        ]
        return pa.array(repaired, texts.type)
    return texts


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about ``target_bytes`` of valid UTF-8 ``text``, ignoring input batching."""
    pending, total_bytes = [], 0
    for batch in filter(len, batches):
        text_index = batch.schema.get_field_index("text")
        batch = batch.set_column(
            text_index, batch.field(text_index), well_formed(batch[text_index])
        )
        lengths = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        ends = total_bytes + np.cumsum(lengths, dtype=np.int64)
        start, total_bytes = 0, ends[-1]
        for stop in (
            np.flatnonzero(ends // target_bytes > (ends - lengths) // target_bytes) + 1
        ):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending, start = [], stop
        if start < len(batch):
            pending.append(batch[start:])
    if pending:
        yield pa.concat_batches(pending)


def map_texts(
    df: DataFrame, transform: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``transform`` to size-bounded Arrow batches of a DataFrame with a ``text`` column."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(
        lambda batches: map(transform, rebatch_by_text_size(batches, BATCH_BYTES)),
        schema,
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, starting at 0 and ending at their sum."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
