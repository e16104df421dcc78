"""The matrix products and graph steps that run in NumPy, inside Arrow tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# These functions travel with their tasks, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# About how many numbers a task holds in one array.
WORKING_CELLS = 4_000_000
# About how many it handles at once where nothing is gained by more: these fit a processor's cache.
_CELLS_PER_CHUNK = 65_536
# A bitmap keeps a number in the 64-bit word that this shift of it names.
WORD_SHIFT = 6


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join small batches, so that more is added up before anything is shuffled."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= 8 * WORKING_CELLS:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + length)`` for every start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def chunk_slices(lengths: np.ndarray) -> list[slice]:
    """Consecutive slices that cover ``lengths``, each with a modest sum apart from its first."""
    breaks = np.flatnonzero(np.diff(np.cumsum(lengths) // _CELLS_PER_CHUNK)) + 1
    return [slice(start, end) for start, end in pairwise([0, *breaks, len(lengths)])]


class Overlaps(NamedTuple):
    """Pairs of positions in the sorted ``items``, ordered by ``a`` and then ``b``."""

    items: pa.Array
    a: np.ndarray
    b: np.ndarray
    a_groups: np.ndarray
    b_groups: np.ndarray
    shared: np.ndarray

    def take(self, chosen: np.ndarray) -> "Overlaps":
        """Some of the pairs."""
        return Overlaps(self.items, *(column[chosen] for column in self[1:]))

    def as_batch(self) -> pa.RecordBatch:
        """The pairs with the items themselves."""
        named = self._replace(a=self.items.take(self.a), b=self.items.take(self.b))
        return pa.record_batch(list(named[1:]), list(self._fields[1:]))


def _multiply_tiles(tiles: pa.RecordBatch) -> Iterator[Overlaps]:
    """Multiply the sparse 0/1 matrices whose rows are the lists ``left`` and ``right``.

    The lists hold ``item, weight``. Each portion has all pairs of its left items, with the number
    of rows that have ``a`` on the left and a different ``b`` on the right.
    """
    left, right = tiles["left"], tiles["right"]
    sides = left.flatten(), right.flatten()
    items = pc.unique(pa.concat_arrays([side.field("item") for side in sides])).sort()
    weights = np.zeros(len(items), np.int64)
    positions = []
    for side in sides:
        positions.append(
            pc.index_in(side.field("item"), items).to_numpy().astype(np.int64)
        )
        weights[positions[-1]] = side.field("weight").to_numpy()
    left_ids, right_ids = positions
    widths = right.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(widths) - widths

    by_item = np.argsort(left_ids)
    rows = np.repeat(np.arange(len(left)), left.value_lengths())
    left_ids, rows = left_ids[by_item], rows[by_item]
    full = np.flatnonzero(np.diff(np.cumsum(widths[rows]) // WORKING_CELLS))
    breaks = np.unique(np.searchsorted(left_ids, left_ids[full], side="right"))
    for ids, in_rows in zip(np.split(left_ids, breaks), np.split(rows, breaks)):
        a = np.repeat(ids, widths[in_rows])
        b = right_ids[concat_ranges(starts[in_rows], widths[in_rows])]
        cells, shared = np.unique((a * len(items) + b)[a != b], return_counts=True)
        a, b = np.divmod(cells, len(items))
        yield Overlaps(items, a, b, weights[a], weights[b], shared)


def sparse_gram(
    batches: Iterable[pa.RecordBatch], ordered: bool = False, min_ratio: float = 0.0
) -> Iterator[pa.RecordBatch]:
    """The overlaps within a task's tiles. A pair may come more than once; its counts then add up.

    A pair's smaller weight must reach ``min_ratio`` of its larger. ``ordered`` keeps only a < b.
    """
    for batch in _coalesce_batches(batches):
        for pairs in _multiply_tiles(batch):
            weights = pairs.a_groups, pairs.b_groups
            alike = np.minimum(*weights) / np.maximum(*weights) >= min_ratio
            yield pairs.take(
                alike & (pairs.a < pairs.b) if ordered else alike
            ).as_batch()


def reduce_block_overlaps(
    block: pa.Table, finish: Callable[[Overlaps], Overlaps]
) -> pa.Table:
    """What ``finish`` keeps of the overlaps, given all tiles of the items on the left."""
    [tiles] = block.combine_chunks().to_batches()
    return pa.Table.from_batches(
        [finish(pairs).as_batch() for pairs in _multiply_tiles(tiles)]
    )


def best_partners(k: int, pairs: Overlaps) -> Overlaps:
    """Each item's ``k`` pairs with the highest Jaccard similarity; ties go to the lower ``b``."""
    similarity = pairs.shared / (pairs.a_groups + pairs.b_groups - pairs.shared)
    place = np.arange(len(pairs.a)) - np.searchsorted(pairs.a, pairs.a)
    return pairs.take(np.lexsort((-similarity, pairs.a))[place < k])


def _merge_bitmap_words(
    owners: np.ndarray, words: np.ndarray, bits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The same sparse bitmaps with each word of an owner once, ordered by owner."""
    cells = owners.astype(np.int64) << 32 | words
    order = np.argsort(cells)
    firsts = np.flatnonzero(np.diff(cells[order], prepend=-1))
    return (
        owners[order[firsts]],
        words[order[firsts]],
        np.bitwise_or.reduceat(bits[order], firsts),
    )


def mark_partners(
    batches: Iterable[pa.RecordBatch], below: int
) -> Iterator[pa.RecordBatch]:
    """``id, word, bits``: bitmaps of the ids ``right`` of each ``left`` id ``below`` a bound."""
    for tiles in _coalesce_batches(batches):
        left, right = tiles["left"], tiles["right"]
        words, places = np.divmod(right.flatten().to_numpy(), 1 << WORD_SHIFT)
        holders = right.value_parent_indices().to_numpy()
        holders, words, bits = _merge_bitmap_words(
            holders, words, 1 << places.astype(np.int64)
        )
        widths = np.bincount(holders, minlength=len(tiles))
        starts = np.cumsum(widths) - widths

        ids = left.flatten().to_numpy()
        rows = left.value_parent_indices().to_numpy()
        by_id = np.argsort(ids)[: np.count_nonzero(ids < below)]
        ids, rows, marked = ids[by_id], rows[by_id], []
        for part in chunk_slices(widths[rows]):
            width = widths[rows[part]]
            at = concat_ranges(starts[rows[part]], width)
            marked.append(
                _merge_bitmap_words(np.repeat(ids[part], width), words[at], bits[at])
            )
            if (
                part.stop == len(ids)
                or sum(len(some[0]) for some in marked) >= WORKING_CELLS
            ):
                merged, marked = (
                    _merge_bitmap_words(*map(np.concatenate, zip(*marked))),
                    [],
                )
                yield pa.record_batch(list(merged), ["id", "word", "bits"])


def spread_in_lists(
    batches: Iterable[pa.RecordBatch], vector: pa.Table
) -> Iterator[pa.RecordBatch]:
    """``id, received``: the sum of the others' values over the lists of ``items`` that hold an id.

    The ``vector`` has a ``value`` for every ``id`` from 0 up.
    """
    values, received = np.zeros((2, len(vector)))
    values[vector["id"].to_numpy()] = vector["value"].to_numpy()
    for batch in batches:
        ids = batch["items"].flatten().to_numpy()
        rows = batch["items"].value_parent_indices().to_numpy()
        np.add.at(received, ids, np.bincount(rows, values[ids])[rows] - values[ids])
    reached = np.flatnonzero(received)
    yield pa.record_batch(
        {"id": reached.astype(np.int32), "received": received[reached]}
    )


def score_top_k_items(k: int, users: pa.Table, items: pa.Table) -> pa.Table:
    """``user, item, score``: the ``k`` items whose ``features`` score best with each user's.

    A user's ``excluded`` items are passed over, and ties go to the lower id.
    """
    schema = pa.schema({"user": pa.int32(), "item": pa.int32(), "score": pa.float64()})
    found = [schema.empty_table()]
    if not (len(users) and len(items)):
        return found[0]

    def matrix(table: pa.Table) -> np.ndarray:
        return (
            pc.list_flatten(table["features"])
            .to_numpy()
            .astype(float)
            .reshape(len(table), -1)
        )

    items = items.sort_by("id")
    item_ids = items["id"].to_numpy()
    item_factors = matrix(items)
    k = min(k, len(items))
    step = max(1, WORKING_CELLS // len(items))
    for start in range(0, len(users), step):
        part = users.slice(start, step)
        scores = matrix(part) @ item_factors.T
        exclusions = pc.list_value_length(part["excluded"]).fill_null(0)
        owners = np.repeat(np.arange(len(part)), exclusions)
        scores[owners, np.searchsorted(item_ids, pc.list_flatten(part["excluded"]))] = (
            -np.inf
        )
        kth = np.partition(scores, -k, axis=1)[:, [-k]]
        ties = (scores == kth) & (kth > -np.inf)
        user, item = np.nonzero((scores > kth) | (ties & (ties.cumsum(axis=1) <= k)))
        best = {
            "user": part["id"].take(user),
            "item": item_ids[item],
            "score": scores[user, item],
        }
        found.append(pa.table(best))
    return pa.concat_tables(found)


def solve_nonnegative(
    batches: Iterable[pa.RecordBatch], gram: np.ndarray, sweeps: int = 50
) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``features`` by the x >= 0 that best solves ``gram @ x = features``."""
    rank = len(gram)
    for batch in batches:
        targets = batch["features"].flatten().to_numpy().reshape(-1, rank)
        solved = np.zeros_like(targets)
        for axis in np.tile(np.flatnonzero(gram.diagonal()), sweeps):
            step = (targets[:, axis] - solved @ gram[axis]) / gram[axis, axis]
            solved[:, axis] = np.maximum(solved[:, axis] + step, 0)
        features = pa.FixedSizeListArray.from_arrays(solved.ravel(), rank)
        yield batch.set_column(1, "features", features.cast(batch["features"].type))


def lowest_connected(node_count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the nodes numbered from 0, the lowest one that the links ``a, b`` join it to."""
    roots = np.arange(node_count)
    while len(a):
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, above := roots[roots]):
            roots = above
        apart = roots[a] != roots[b]
        a, b = roots[a[apart]], roots[b[apart]]
    return roots


def label_components(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, root`` for the links ``a, b`` of one task."""
    if held := list(batches):
        links = pa.concat_batches(held)
        ends = pa.concat_arrays([links["a"], links["b"]]).dictionary_encode()
        nodes = ends.dictionary
        roots = lowest_connected(len(nodes), *np.split(ends.indices.to_numpy(), 2))
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})
