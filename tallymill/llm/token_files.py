"""Token id storage in Parquet list columns, optimized for selective reads.

A dataset is a directory with two tables. ``documents`` has one file per shard, sorted by ascending
``doc_id``. ``shards`` stores each shard's global token offset, so every task can write its file
without waiting for the others.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.llm.shards import DOCS_PER_SHARD, partition_into_shards
from tallymill.llm.tasks import to_list_array, rebatch_by_text_size
from tallymill.llm.tokenization import (
    TOKENIZER_BATCH_BYTES,
    encoder_for,
    broadcast_tokenizer,
)

_DOCUMENT_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, token_ids array<int>"
)
_SHARD_SCHEMA = "shard int, shard_start long, shard_tokens long, longest long"


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet encoding and size settings. Smaller row groups and pages make point reads cheaper."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 1024 * 1024
    page_bytes: int = 256 * 1024
    docs_per_page: int = 256
    docs_per_shard: int = DOCS_PER_SHARD

    def writer_options(self) -> dict[str, object]:
        """Return options for Spark's Parquet writer, which adds page indexes automatically."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            # Parquet v2 delta-encodes every integer column that is not dictionary-encoded.
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.docs_per_page,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 64,
        }


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    end_id: int,
    layout: ParquetLayout = ParquetLayout(),
) -> None:
    """Tokenize each text, append ``end_id``, and write a new dataset to ``dataset_dir``.

    Null and empty texts become just ``end_id``, and long texts are never truncated. Duplicate rows
    are preserved. Null ids sort first, and rows with equal ids are ordered by text within each
    shard. Other columns are ignored. Empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    definition = broadcast_tokenizer(spark, tokenizer_path)

    def encode_shard(batches):
        encoder = encoder_for(definition.value)
        tokens_written = 0
        for batch in rebatch_by_text_size(batches, TOKENIZER_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    encoded = partition_into_shards(docs, layout.docs_per_shard).mapInArrow(
        encode_shard, _DOCUMENT_SCHEMA
    )
    encoded.write.options(**layout.writer_options()).parquet(f"{dataset_dir}/documents")

    shard_stats = (
        _read_documents(spark, dataset_dir)
        .groupBy("shard")
        .agg(
            F.sum("n_tokens").alias("shard_tokens"), F.max("n_tokens").alias("longest")
        )
    )
    # The unpartitioned window is safe: there is one row per shard and the shard count is bounded.
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - F.col(
        "shard_tokens"
    )
    shard_stats.withColumn("shard_start", shard_start).write.parquet(
        f"{dataset_dir}/shards"
    )


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, token_ids``, where ``start`` is the global token offset.

    Filters on ``doc_id`` are pushed down to skip files, row groups and pages. Omitting
    ``token_ids`` reads only a few bytes of metadata per document.
    """
    return _with_global_offsets(
        _read_documents(spark, dataset_dir), _read_shards(spark, dataset_dir)
    )


def read_token_range(
    spark: SparkSession, dataset_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at global offsets ``[start, stop)`` as ``doc_id, start, token_ids``.

    Only the Parquet pages around that range are read.
    """
    shards = _read_shards(spark, dataset_dir)
    shard_start = F.col("shard_start")
    overlapping_shards = shards.where(
        (shard_start < stop) & (shard_start + F.col("shard_tokens") > start)
    )
    shard_info = F.struct("shard", "shard_start", "longest")
    first, last = overlapping_shards.agg(F.min(shard_info), F.max(shard_info)).first()

    shard = F.col("shard")
    start_in_shard = F.col("start_in_shard")
    pushdown_filter = F.lit(False)
    if first:
        pushdown_filter = (
            shard.between(first.shard, last.shard)
            & (
                (shard > first.shard)
                | (start_in_shard > start - first.shard_start - first.longest)
            )
            & ((shard < last.shard) | (start_in_shard < stop - last.shard_start))
        )
    docs = _with_global_offsets(
        _read_documents(spark, dataset_dir).where(pushdown_filter), shards
    )
    slice_start = F.greatest("start", F.lit(start))
    length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
    ids = F.slice(
        "token_ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
    )
    return docs.where(length > 0).select(
        "doc_id", slice_start.alias("start"), ids.alias("token_ids")
    )


def _read_documents(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_SCHEMA).parquet(f"{dataset_dir}/documents")


def _read_shards(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{dataset_dir}/shards")


def _with_global_offsets(documents: DataFrame, shards: DataFrame) -> DataFrame:
    start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
    joined = documents.join(F.broadcast(shards), "shard")
    return joined.select("doc_id", start, "n_tokens", "token_ids")
