"""Test co-occurrence counts and graph algorithms against brute-force implementations."""

from collections import Counter
from itertools import combinations, permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallymill.operators import baskets
from tallymill.plans import kernels
from tallymill.plans.cooccurrence import (
    ItemGraph,
    find_most_similar,
    find_cooccurring_pairs,
)
from tallymill.plans.graphs import connected_components
from tallymill.plans.limits import BLOCK_PAIRS, BROADCAST_ROWS, CHUNK_ITEMS
from tallymill.plans.scratch import ScratchTable
from tallymill.queries.baskets import product_centrality
from tallymill.queries.common import WITH_SALES
from tallymill.session import overridden
from tests.support import assert_rows, rows, run_sql


def generate_random_baskets(large: int) -> list[set[str]]:
    """Generate many small baskets, `large` big ones that add rare products, and isolated products."""
    random = Random(large)
    common_codes = [f"p{i}" for i in range(12)]
    rare_codes = [f"r{i}" for i in range(25)]
    small_baskets = [
        set(random.sample(common_codes, random.randint(1, 4))) for _ in range(60)
    ]
    large_baskets = [
        set(random.sample(common_codes + rare_codes, random.randint(10, 22)))
        for _ in range(large)
    ]
    return [
        *small_baskets,
        *large_baskets,
        {"alone"},
        {"twin", "\U0001f600"},
        {"twin", "ﬁ"},
        {"p0", *"UVWXYZ"},
    ]


def make_sales_df(spark, sets):
    lines = [
        (1, str(basket_id), code)
        for basket_id, codes in enumerate(sets)
        for code in [*codes, None]
    ]
    schema = "customer_id bigint, invoice_no string, stock_code string"
    return spark.createDataFrame([*lines, *lines[:9], (2, "empty", None)], schema)


def count_cooccurrences(sets) -> Counter:
    return Counter(pair for codes in sets for pair in permutations(codes, 2))


def compute_exact_centrality(sets) -> dict[str, tuple[int, float]]:
    codes = sorted(set().union(*sets))
    incidence = np.array(
        [[code in basket for code in codes] for basket in sets], dtype=float
    )
    weights = incidence.T @ incidence
    np.fill_diagonal(weights, 0)
    weighted_degrees = weights.sum(axis=0)
    num_products = len(codes)
    transition_matrix = np.where(
        weighted_degrees > 0,
        weights / np.maximum(weighted_degrees, 1),
        1 / num_products,
    )
    scores = np.linalg.solve(
        np.eye(num_products) - 0.85 * transition_matrix,
        np.full(num_products, 0.15 / num_products),
    )
    return dict(zip(codes, zip((weights > 0).sum(axis=0), scores)))


def assert_centrality(actual_df, sets):
    expected = compute_exact_centrality(sets)
    assert rows(actual_df) == [
        (code, degree, pytest.approx(score, rel=1e-8))
        for code, (degree, score) in expected.items()
    ]


@pytest.fixture(params=[0, 2, 7], ids=["no large baskets", "few", "many"])
def sets(request, spark):
    with overridden(spark, {CHUNK_ITEMS.key: 4, BLOCK_PAIRS.key: 60}):
        yield generate_random_baskets(large=request.param)


@pytest.mark.parametrize("least, similarity", [(1, 0.0), (3, 0.0), (2, 0.25)])
def test_cooccurring_pairs_match_brute_force(spark, sets, least, similarity):
    item_counts = Counter(code for codes in sets for code in codes)
    pair_counts = count_cooccurrences(sets).items()
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts
        if a < b and n >= least
    ]
    expected = [
        row for row in expected if row[2] / (row[3] + row[4] - row[2]) >= similarity
    ]
    basket_items = baskets.build_basket_items(make_sales_df(spark, sets))
    assert_rows(find_cooccurring_pairs(basket_items, least, similarity), expected)


def test_product_families_look_up_large_baskets_only_for_candidate_pairs(
    spark, scratch_rows
):
    random = Random(1)
    codes = [f"p{i:03}" for i in range(300)]
    sets = [set(random.sample(codes, size)) for size in [20] * 1000 + [70] * 20]
    # x and y are linked only when large baskets are counted, and they meet the threshold exactly.
    for basket in sets[-8:] + sets[:2]:
        basket |= {"x", "y"}
    sets += [{"x"}, {"y"}] * 15
    expected = [*((code, code, 1) for code in codes), ("x", "x", 2), ("y", "x", 2)]
    assert_rows(baskets.product_families(make_sales_df(spark, sets)), expected)
    assert max(scratch_rows) == sum(map(len, sets))


def test_most_similar_items_match_brute_force(spark, sets):
    item_counts = Counter(code for codes in sets for code in codes)
    pair_counts = count_cooccurrences(sets).items()
    expected = []
    for code in item_counts:
        scored = [
            (-n / (item_counts[a] + item_counts[b] - n), b, n)
            for (a, b), n in pair_counts
            if a == code
        ]
        expected += [
            (code, rank, b, n, -s)
            for rank, (s, b, n) in enumerate(sorted(scored)[:3], 1)
        ]
    basket_items = baskets.build_basket_items(make_sales_df(spark, sets))
    assert_rows(find_most_similar(basket_items, 3), expected)


def test_centrality_with_large_baskets_and_isolated_products(spark):
    sets = generate_random_baskets(large=7)
    with overridden(spark, {CHUNK_ITEMS.key: 4, BLOCK_PAIRS.key: 60}):
        assert_centrality(baskets.product_centrality(make_sales_df(spark, sets)), sets)


def test_scratch_tables_do_not_exceed_input_size_for_large_baskets(spark, monkeypatch):
    row_counts = []
    original_init = ScratchTable.__init__

    def init_and_record_row_count(table, df):
        original_init(table, df)
        row_counts.append(table.extent().rows)

    monkeypatch.setattr(ScratchTable, "__init__", init_and_record_row_count)
    num_lines = 20 * 3000
    sales_df = spark.range(num_lines).selectExpr(
        "1 AS customer_id",
        "string(id div 3000) AS invoice_no",
        "lpad(id, 5, '0') AS stock_code",
    )
    assert baskets.mine_association_rules(sales_df).isEmpty()
    scaled_score_expr = f"round(score * {num_lines}, 6)"
    centrality_df = baskets.product_centrality(sales_df).selectExpr(
        "neighbours", scaled_score_expr
    )
    assert rows(centrality_df.distinct()) == [(2999, 1.0)]
    similar_df = find_most_similar(baskets.build_basket_items(sales_df), 2)
    expected = [("03000", 1, "03001"), ("03000", 2, "03002"), ("05999", 1, "03000")]
    assert (
        rows(similar_df.where("a IN ('03000', '05999')"), "a", "place", "b")[:3]
        == expected
    )
    assert max(row_counts) == num_lines


def test_centrality_iterations_do_not_materialize_per_basket_rows(spark, scratch_rows):
    random = Random(1)
    sets = [set(random.sample("abcde", 2)) for _ in range(1000)]
    assert_centrality(baskets.product_centrality(make_sales_df(spark, sets)), sets)
    assert [count for count in scratch_rows if count > 5] == [2000, 1000]


def test_item_graph_exceeding_broadcast_row_limit(spark):
    random = Random(1)
    sets = generate_random_baskets(large=2)
    sets += [set(map(str, random.sample(range(200), 6))) for _ in range(80)]
    with overridden(spark, {BROADCAST_ROWS.key: 100, CHUNK_ITEMS.key: 8}):
        graph = ItemGraph(baskets.build_basket_items(make_sales_df(spark, sets)))
    item_ids = dict(rows(graph.items.rows, "item", "id"))
    pair_counts = count_cooccurrences(sets).items()
    message_sums_df = (
        graph.spread(graph.items, F.col("id") + 0.5).groupBy("id").sum("received")
    )
    expected = []
    for code, item_id in item_ids.items():
        messages = [n * (item_ids[b] + 0.5) for (a, b), n in pair_counts if a == code]
        expected.append((item_id, code, len(messages), float(sum(messages))))
    assert item_ids.keys() == set().union(*sets)
    assert_rows(
        graph.neighbour_counts().join(message_sums_df, "id", "left").fillna(0), expected
    )


def test_centrality_on_sample_data(spark, sample_dir):
    sql = f"""{WITH_SALES} SELECT list(stock_code) AS codes FROM sales
        WHERE stock_code IS NOT NULL GROUP BY invoice_no, customer_id"""
    sets = [set(codes) for codes in run_sql(sql, sample_dir)["codes"].to_pylist()]
    assert_centrality(product_centrality(spark, sample_dir), sets)


def test_mines_frequent_itemsets_of_all_sizes(spark):
    sets = (
        generate_random_baskets(large=3)
        + [set("abcde")] * 4
        + [set("abcx"), set("fghi")] * 3
    )
    support_counts = Counter(
        itemset
        for codes in sets
        for size in range(2, 7)
        for itemset in combinations(sorted(codes), size)
    )
    expected = [
        (itemset, len(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 4
    ]
    assert max(size for _, size, _ in expected) == 5
    actual_df = baskets.mine_frequent_itemsets(
        make_sales_df(spark, sets), min_share=0.05, min_baskets=2
    )
    assert_rows(actual_df, expected)


def test_connected_components_of_chain_and_star_graphs(spark, either_scale):
    edges = [(node, node + 1) for node in range(150)] + [
        (500, leaf) for leaf in range(200, 300)
    ]
    expected = [(node, 0, 151) for node in range(151)]
    expected += [(node, 200, 101) for node in [*range(200, 300), 500]]
    assert_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_sparse_gram_with_small_chunks(monkeypatch):
    monkeypatch.setattr(kernels, "WORKING_CELLS", 16)
    sets = generate_random_baskets(large=3)
    item_lists = pa.array(
        [[{"item": code, "weight": 1} for code in codes] for codes in sets]
    )
    batches = pa.table({"left": item_lists, "right": item_lists}).to_batches(
        max_chunksize=7
    )
    actual_counts = Counter()
    for batch in kernels.sparse_gram(batches, ordered=True):
        for row in batch.to_pylist():
            actual_counts[row["a"], row["b"]] += row["shared"]
    assert actual_counts == {
        (a, b): n for (a, b), n in count_cooccurrences(sets).items() if a < b
    }
