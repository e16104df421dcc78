"""Test BagMinHash against exact weighted Jaccard, and duplicate classes against all-pairs comparison."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import near_duplicates, queries
from tallymill.llm.bag_minhash import build_shingle_bags, compute_signatures
from tallymill.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.support import make_edge_case_documents, prose, table, words
from tests.support import assert_rows, rows


def count_shingles(text: str, width: int = 5) -> Counter:
    tokens = words(text)
    starts = range(max(len(tokens) - width, 0) + 1)
    return Counter(tuple(tokens[start : start + width]) or text for start in starts)


def compare_all_pairs(docs) -> list[tuple]:
    bags = {text: count_shingles(text) for _, text in docs if text is not None}
    sizes = {text: bag.total() for text, bag in bags.items()}
    classes = {text: {text} for text in bags}
    for a, b in combinations(bags, 2):
        if 5 * min(sizes[a], sizes[b]) >= 4 * max(sizes[a], sizes[b]):
            overlap = sum(
                min(bags[a][key], bags[b][key])
                for key in bags[a].keys() & bags[b].keys()
            )
            if 5 * overlap >= 4 * (sizes[a] + sizes[b] - overlap):
                merged = classes[a] | classes[b]
                classes.update(dict.fromkeys(merged, merged))
    expected = []
    for doc_id, text in docs:
        ids = (
            [doc_id]
            if text is None
            else [i for i, other in docs if other in classes[text]]
        )
        expected.append((doc_id, min(set(ids) - {None}, default=None), len(ids)))
    return expected


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.mark.parametrize(
    "left, right",
    [
        ("a b c d", "c d e"),
        ("a " * 3, "a " * 4),
        ("a " * 700 + "b " * 5 + "c", "a " * 300 + "b " * 90),
        (make_numbered_words("w", 0, 9000), make_numbered_words("w", 1000, 10_000)),
    ],
    ids=["sets", "one weight", "heavy weights", "long"],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    a = count_shingles(left, 1)
    b = count_shingles(right, 1)
    sig_a, sig_b = compute_signatures(
        build_shingle_bags(pa.array([left, right]), 1), 10_000
    )
    assert (sig_a == sig_b).mean() == pytest.approx(
        (a & b).total() / (a | b).total(), abs=0.015
    )


def test_signatures_are_independent_of_batching():
    texts = [prose(Random(1), 3000, "a b"), None, "short", "", prose(Random(2), 200)]
    unbatched = [
        compute_signatures(build_shingle_bags(pa.array([text], pa.string()), 5), 64)
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(build_shingle_bags(pa.array(texts), 5), 64),
        np.vstack(unbatched),
    )


def test_deduplication_handles_edge_cases_threshold_and_repeated_shingles(spark):
    docs = make_edge_case_documents()
    docs += [
        (20, docs[11][1] + " more"),
        (21, "one!"),
        (22, None),
        (23, "?!"),
        (24, "no ID"),
    ]
    docs += [
        (30, make_numbered_words("a", 0, 12)),
        (31, make_numbered_words("a", 0, 14)),
    ]
    docs += [
        (40, make_numbered_words("b", 0, 83)),
        (41, make_numbered_words("b", 0, 104)),
    ]
    docs += [
        (50, "la " * 50),
        (51, "la " * 55),
        (52, "la " * 200),
        (None, "only"),
        (None, "only"),
    ]
    expected = compare_all_pairs(docs)
    assert {(31, 30, 2), (41, 41, 1), (51, 50, 2), (52, 52, 1), (22, 22, 1)} <= set(
        expected
    )
    assert_rows(near_duplicate_classes(table(spark, docs)), expected)

    deduplicated_df = drop_near_duplicates(table(spark, docs))
    representatives = {
        doc for doc, (doc_id, class_id, _) in zip(docs, expected) if doc_id == class_id
    }
    assert deduplicated_df.columns == table(spark, docs).columns
    assert_rows(deduplicated_df, table(spark, representatives))


def test_finds_all_duplicates_when_buckets_exceed_block_size(spark, large_scale_plans):
    clique = [f"{make_numbered_words('c', 0, 100)} end{number}" for number in range(60)]
    chain = [
        make_numbered_words("s", 8 * number, 8 * number + 104) for number in range(20)
    ]
    # These texts hash to the same buckets, but only meet the similarity threshold within each pair.
    passage = make_numbered_words("p", 0, 100)
    pairs = [
        f"{passage} {make_numbered_words(f'u{n // 2}x', 0, 14 + n % 2)}"
        for n in range(80)
    ]
    singletons = [
        f"{passage} {make_numbered_words(f'v{number}x', 0, 40)}" for number in range(40)
    ]
    docs = list(enumerate(clique + chain + pairs + singletons + clique[:1] * 100))
    result_df = near_duplicate_classes(
        table(spark, docs), Similarity(texts_per_block=4)
    )
    assert_rows(result_df, compare_all_pairs(docs))


@pytest.fixture
def tiles(monkeypatch) -> list[int]:
    """Record the total number of tile rows generated by each second pass."""
    row_counts = []
    original_fn = near_duplicates._remaining_tiles

    def record_row_count(*args):
        row_counts.append((tiles_df := original_fn(*args)).count())
        return tiles_df

    monkeypatch.setattr(near_duplicates, "_remaining_tiles", record_row_count)
    return row_counts


def test_variants_similar_only_to_original_need_no_second_pass(spark, tiles):
    original = make_numbered_words("o", 0, 104)
    texts = [
        *(f"{original} {make_numbered_words(f'v{n}x', 0, 20)}" for n in range(200)),
        original,
    ]
    result_df = near_duplicate_classes(
        table(spark, enumerate(texts)), Similarity(texts_per_block=8)
    )
    assert rows(result_df.drop("doc_id").distinct()) == [(0, 201)]
    assert tiles[0] < 2 * len(texts)


def test_pages_sharing_a_template_are_not_compared_pairwise(spark, tiles):
    # Pairwise page similarity is 0.77. The excerpt is contained in every page but matches none.
    pages = [
        f"{make_numbered_words('t', 0, 100)} {make_numbered_words(f'p{n}x', 0, 14)}"
        for n in range(300)
    ]
    docs = list(
        enumerate([*pages, make_numbered_words("t", 0, 88), pages[0] + " more"])
    )
    result_df = near_duplicate_classes(
        table(spark, docs), Similarity(texts_per_block=8)
    )
    assert_rows(result_df, compare_all_pairs(docs))
    assert tiles[0] < 10 * len(docs)


def test_second_pass_assigns_every_similar_cross_component_pair_to_a_shared_tile(spark):
    rng, sets = Random(4), {}
    for node in range(60):
        unique_elements = range(
            1000 * (node + 1), 1000 * (node + 1) + rng.randint(0, 26)
        )
        sets[node] = {*range(rng.randint(0, 5), 100), *unique_elements}
    roots = {node: node if node % 2 else 0 for node in sets}
    members = [(node, len(sets[node]), 7, roots[node]) for node in sets]
    bags = [(node, sorted(sets[node])) for node in sets]
    tiles_df = near_duplicates._remaining_tiles(
        spark.createDataFrame(members, "node long, size long, bucket long, root long"),
        spark.createDataFrame(bags, "node long, elements array<long>"),
        Similarity(texts_per_block=4),
    )
    tiles_by_node = {node: set() for node in sets}
    for node, x, y in rows(tiles_df, "node", "x", "y"):
        tiles_by_node[node].add((x, y))
    cross_pairs = [(a, b) for a, b in combinations(sets, 2) if roots[a] != roots[b]]
    similar_pairs = [
        (a, b)
        for a, b in cross_pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    assert len(similar_pairs) > 100 and all(
        tiles_by_node[a] & tiles_by_node[b] for a, b in similar_pairs
    )


def test_texts_that_share_only_a_passage_are_not_compared(spark):
    elements = [(n, [*range(7), *range(100 * n, 100 * n + 3)]) for n in (1, 2, 3)] + [
        (4, [1, 2])
    ]
    elements.append((5, elements[0][1]))
    bags_df = spark.createDataFrame(elements, "node long, elements array<long>")
    nodes_df = spark.createDataFrame(
        [(1, 1), (2, 2), (3, 3), (4, 4), (5, 1)], "node long, root long"
    )
    assert rows(
        near_duplicates._filter_linkable_nodes(nodes_df, bags_df, Similarity()), "node"
    ) == [(4,)]


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicate_classes(table(spark, []))) == []


def test_sample_document_classes_match_all_pairs_comparison(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = rows(queries.load_table(spark, data_dir, "documents"), "doc_id", "text")
    assert_rows(queries.duplicate_classes(spark, data_dir), compare_all_pairs(docs))
