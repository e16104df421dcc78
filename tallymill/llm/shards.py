"""Deterministic range partitioning of a corpus by ``doc_id``."""

import json
import math
import operator
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCS_PER_SHARD = 4096
# Shard size grows once this count is reached, which bounds every table with one row per shard.
MOST_SHARDS = 65_536
_SAMPLED_IDS_PER_SHARD = 64


def partition_into_shards(
    docs: DataFrame, docs_per_shard: int = DOCS_PER_SHARD
) -> DataFrame:
    """Return ``shard, doc_id, text`` with one shard per partition, sorted by id and then text.

    Null ids sort first. An id with enough rows to fill at least two shards is treated as skewed:
    its rows are distributed evenly across consecutive shards, even if their texts are identical.

    Unlike ``repartitionByRange``, this computes boundaries without reading the text column and
    assigns rows by content alone, so a retried task produces the same shards.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    n_null_bounds, bounds = _compute_shard_boundaries(rows, docs_per_shard)
    n_shards = n_null_bounds + len(bounds) + 1
    last_shard = n_null_bounds + _search_boundaries(bounds, operator.le)
    if n_null_bounds or len(set(bounds)) < len(bounds):
        first_shard = F.when(F.isnull("doc_id"), 0).otherwise(
            n_null_bounds + _search_boundaries(bounds, operator.lt)
        )
        is_skewed = last_shard - first_shard > 1
        non_skewed = rows.where(~is_skewed).withColumns(
            {"shard": last_shard, "copies": F.lit(1)}
        )
        sharded = non_skewed.unionByName(
            _assign_shards_round_robin(
                rows.where(is_skewed), first_shard, last_shard - first_shard + 1
            )
        )
        exploded_shard = F.explode(F.array_repeat("shard", "copies"))
        sharded = sharded.repartitionById(n_shards, "shard").withColumn(
            "shard", exploded_shard
        )
    else:
        sharded = rows.withColumn("shard", last_shard).repartitionById(
            n_shards, "shard"
        )
    return sharded.select("shard", "doc_id", "text").sortWithinPartitions(
        "doc_id", "text"
    )


def _compute_shard_boundaries(
    rows: DataFrame, docs_per_shard: int
) -> tuple[int, list[int]]:
    """Return the number of shard boundaries among null ids and the sorted non-null boundary ids.

    Each boundary starts a shard after the first. Only skewed ids appear more than once.
    """
    n_rows = rows.count()
    shard_size = max(docs_per_shard, n_rows // MOST_SHARDS + 1)
    n_shards = max(1, math.ceil(n_rows / shard_size))
    sample_modulus = max(1, n_rows // (n_shards * _SAMPLED_IDS_PER_SHARD))
    is_skewed = F.col("count") >= 2 * shard_size
    is_sampled = F.col("doc_id").isNotNull() & (
        F.pmod(F.xxhash64("doc_id"), F.lit(sample_modulus)) == 0
    )
    candidates = rows.groupBy("doc_id").count().where(is_skewed | is_sampled)
    bounds_per_id = (
        F.when(is_skewed, F.floor(F.col("count") / shard_size))
        .otherwise(0)
        .alias("cuts")
    )
    candidate_table = candidates.select("doc_id", bounds_per_id).toArrow()

    ids, repeats = (column.to_numpy() for column in candidate_table.drop_null().columns)
    n_skew_bounds = int(candidate_table["cuts"].to_numpy().sum())
    sample = np.sort(ids[repeats == 0])
    n_quantiles = n_shards - n_skew_bounds if len(sample) else 1
    quantile_bounds = np.unique(
        sample[np.arange(1, n_quantiles) * len(sample) // max(n_quantiles, 1)]
    )
    bounds = np.sort(np.concatenate([quantile_bounds, np.repeat(ids, repeats)]))
    return n_skew_bounds - int(repeats.sum()), bounds.tolist()


def _search_boundaries(
    bounds: list[int], predicate: Callable[[Column, Column], Column]
) -> Column:
    """Count the ascending bounds that satisfy ``predicate(bound, doc_id)`` using binary search."""
    bounds_array = F.from_json(F.lit(json.dumps(bounds)), "array<long>")
    strides = [1 << power for power in range(len(bounds).bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        is_match = predicate(F.get(bounds_array, index + stride - 1), F.col("doc_id"))
        return F.when(is_match, index + stride).otherwise(index)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _assign_shards_round_robin(
    rows: DataFrame, first_shard: Column, n_shards: Column
) -> DataFrame:
    """Return ``doc_id, text, shard, copies``, spreading duplicates round-robin over their id's shards."""
    salts = F.sequence(F.lit(0), F.least("count", n_shards) - 1)
    salted = rows.groupBy("doc_id", "text").count().withColumn("turn", F.explode(salts))
    shard = first_shard + F.pmod(F.hash("text").cast("long") + F.col("turn"), n_shards)
    copies = F.ceil((F.col("count") - F.col("turn")) / n_shards)
    assignment_cols = shard.cast("int").alias("shard"), copies.cast("int").alias(
        "copies"
    )
    return salted.select("doc_id", "text", *assignment_cols)
