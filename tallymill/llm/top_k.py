"""Exact top-k inner product search using histogram-based radix selection.

The full query-by-corpus score matrix is never materialized or sorted. Each pass computes it in
tiles and keeps only a histogram per query, and the merged histogram narrows the range containing
the query's k-th highest score. A final pass selects the candidates at or above that threshold.
"""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.tasks import prepare_session
from tallymill.plans.kernels import WORKING_CELLS
from tallymill.plans.scratch import ScratchTable

# Scores are clipped to this magnitude so that the difference of any two fits in 64 bits.
MAX_SCORE = 2**62 - 1
_EXCLUDED_SCORE = -MAX_SCORE - 1

_TileFunction = Callable[[pa.Table, pa.Table], pa.Table]


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``vec_id, vector``, mapping each ``embedding`` component x to ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return embeddings.where(is_finite).select("vec_id", vector.alias("vector"))


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int = 20,
    exclude_own_id: bool = True,
    bits_per_pass: int = 8,
    queries_per_tile: int = 8192,
    rows_per_tile: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer ``vector``, as produced by ``quantize``. Ties are
    broken by ascending id, and each tile emits at most ``k`` tied rows per query.

    Rows with a null id, vector or component are dropped. Duplicate rows count separately, both as
    queries and as candidates. Shorter vectors are zero-padded. Scores saturate at ``MAX_SCORE``.
    Other columns are ignored, and an empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_session(corpus.sparkSession)
    (query_df, n_queries, query_norm), (corpus_df, n_rows, row_norm) = map(
        _index_vectors, (queries, corpus)
    )
    grid = (
        math.ceil(n_queries / queries_per_tile) or 1,
        math.ceil(n_rows / rows_per_tile) or 1,
    )

    # Invariant: each query needs ``wanted`` more results with scores in ``[low, low + 2**bits)``.
    bound = min(math.ceil(query_norm * row_norm * (1 + 1e-9)), MAX_SCORE)
    bits = (2 * bound).bit_length()
    state = query_df.withColumns(
        {"low": F.lit(-bound).cast("long"), "wanted": F.lit(k).cast("long")}
    )
    while bits:
        shift = max(0, bits - bits_per_pass)
        histogram_fn = functools.partial(
            _compute_tile_histograms, 1 << (bits - shift), shift, exclude_own_id
        )
        histograms = _map_tiles(
            state, corpus_df, grid, histogram_fn, "row long, bin long, count long"
        )
        state = ScratchTable(_narrow_score_ranges(state, histograms, shift)).rows
        bits = shift

    select_fn = functools.partial(_select_tile_candidates, exclude_own_id)
    schema = "row long, query_id long, vec_id long, score long"
    candidates = _map_tiles(state, corpus_df, grid, select_fn, schema)
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _index_vectors(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Materialize valid rows with a unique ``row`` id; return them, their count and max norm."""
    vector = F.col("vector").cast("array<long>")
    valid_df = vectors.where(
        F.col("vec_id").isNotNull() & F.forall(vector, F.isnotnull)
    )
    row_id = F.monotonically_increasing_id().alias("row")
    table = ScratchTable(
        valid_df.select(row_id, F.col("vec_id").cast("long"), vector.alias("vector"))
    )
    squared_norm = F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    count, max_norm = table.rows.agg(F.count("*"), F.sqrt(F.max(squared_norm))).first()
    return table.rows, count, max_norm or 0.0


def _map_tiles(
    state: DataFrame,
    corpus: DataFrame,
    grid: tuple[int, int],
    tile_fn: _TileFunction,
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn`` to every (query block, corpus block) pair."""

    def group_by_tile(df: DataFrame, axis: int):
        block_id = F.pmod(F.xxhash64("row"), F.lit(grid[axis])).cast("int")
        other_ids = F.explode(F.sequence(F.lit(0), F.lit(grid[1 - axis] - 1)))
        replicated = df.withColumn(f"block{axis}", block_id).withColumn(
            f"block{1 - axis}", other_ids
        )
        return replicated.groupBy("block0", "block1")

    tiles = group_by_tile(state, 0).cogroup(group_by_tile(corpus, 1))
    return tiles.applyInArrow(lambda queries, block: tile_fn(queries, block), schema)


def _narrow_score_ranges(
    state: DataFrame, histograms: DataFrame, shift: int
) -> DataFrame:
    """Narrow each query's score range to the bin containing its lowest top-k score."""
    totals = histograms.groupBy("row", "bin").agg(F.sum("count").alias("count"))
    count_above = F.sum("count").over(
        Window.partitionBy("row").orderBy(F.desc("bin"))
    ) - F.col("count")
    bins = totals.withColumn("above", count_above).join(
        state.select("row", "wanted"), "row"
    )
    top_bins = bins.where(F.col("above") < F.col("wanted"))
    cutoff_bins = top_bins.groupBy("row").agg(
        F.min("bin").alias("bin"), F.max("above").alias("above")
    )
    updates = {
        "low": F.col("low") + F.shiftleft("bin", shift),
        "wanted": F.col("wanted") - F.col("above"),
    }
    return state.join(cutoff_bins, "row").withColumns(updates).drop("bin", "above")


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert vectors to equal-width matrices, using the fastest dtype with exact products."""
    list_arrays = [table["vector"].combine_chunks() for table in tables]
    lengths = [vectors.value_lengths().to_numpy() for vectors in list_arrays]
    width = max(int(sizes.max()) for sizes in lengths)
    matrices = [np.zeros((len(vectors), width), np.int64) for vectors in list_arrays]
    for matrix, vectors, sizes in zip(matrices, list_arrays, lengths):
        matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    score_bound = math.prod(np.linalg.norm(matrix, axis=1).max() for matrix in matrices)
    return [
        matrix.astype(np.float64 if score_bound < 2**52 else object)
        for matrix in matrices
    ]


def _score_query_batches(
    queries: pa.Table, block: pa.Table, exclude_own_id: bool
) -> Iterator[tuple[dict[str, np.ndarray], np.ndarray]]:
    """Yield columnar batches of queries with their scores against the whole corpus block."""
    if not (len(queries) and len(block)):
        return
    query_matrix, corpus_matrix = _to_matrices(queries, block)
    columns = {
        name: queries[name].to_numpy() for name in ("row", "vec_id", "low", "wanted")
    }
    ids = block["vec_id"].to_numpy()
    batch_size = max(1, WORKING_CELLS // (4 * len(block)))
    for offset in range(0, len(queries), batch_size):
        batch = {
            name: column[offset : offset + batch_size]
            for name, column in columns.items()
        }
        products = query_matrix[offset : offset + batch_size] @ corpus_matrix.T
        scores = products.clip(-MAX_SCORE, MAX_SCORE).astype(np.int64)
        if exclude_own_id:
            scores[batch["vec_id"][:, None] == ids] = _EXCLUDED_SCORE
        yield batch, scores


def _concat_to_table(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = np.concatenate(
        [np.zeros((len(names), 0), np.int64), *map(np.stack, parts)], axis=1
    )
    return pa.table(list(columns), names)


def _compute_tile_histograms(
    bins: int, shift: int, exclude_own_id: bool, queries: pa.Table, block: pa.Table
) -> pa.Table:
    """Compute per-query score histograms for one tile.

    Bins below the tile's local k-th score are pruned, since they cannot contain the global one.
    """
    parts = []
    for batch, scores in _score_query_batches(queries, block, exclude_own_id):
        # Each query gets an underflow and an overflow bin for out-of-range scores.
        bin_ids = ((scores - batch["low"][:, None]) >> shift).clip(-1, bins)
        bin_ids += 1 + (bins + 2) * np.arange(len(bin_ids))[:, None]
        counts = np.bincount(bin_ids.ravel(), minlength=len(bin_ids) * (bins + 2))
        counts = counts.reshape(-1, bins + 2)[:, 1:-1]
        count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero(
            (counts > 0) & (count_above < batch["wanted"][:, None])
        )
        parts.append((batch["row"][query_idx], bin_idx, counts[query_idx, bin_idx]))
    return _concat_to_table(parts, ["row", "bin", "count"])


def _select_tile_candidates(
    exclude_own_id: bool, queries: pa.Table, block: pa.Table
) -> pa.Table:
    """Select a tile's rows above each query's k-th score, plus the ties with the smallest ids."""
    block, parts = block.sort_by("vec_id"), []
    ids = block["vec_id"].to_numpy()
    for batch, scores in _score_query_batches(queries, block, exclude_own_id):
        ties = scores == batch["low"][:, None]
        ties &= ties.cumsum(axis=1) <= batch["wanted"][:, None]
        query_idx, row_idx = np.nonzero(ties | (scores > batch["low"][:, None]))
        parts.append(
            (
                batch["row"][query_idx],
                batch["vec_id"][query_idx],
                ids[row_idx],
                scores[query_idx, row_idx],
            )
        )
    return _concat_to_table(parts, ["row", "query_id", "vec_id", "score"])
