"""Test the prefix-filtered join against a brute-force sliding-window reference."""

import math
from random import Random

import pytest

from tallymill.llm import decontamination, queries
from tallymill.llm.decontamination import (
    ContaminationRule,
    contamination,
    drop_contaminated,
)
from tests.llm.support import make_edge_case_documents, prose, table, words
from tests.support import assert_matches_sql, assert_rows, rows

ITEMS_SCHEMA = "item_id long, text string"


def matches_window(window, candidate, rule) -> bool:
    shingle_size = min(rule.shingle_words, len(window))
    offsets = range(len(window) - shingle_size + 1)
    match_count = sum(
        window[i : i + shingle_size] == candidate[i : i + shingle_size] for i in offsets
    )
    return match_count >= math.ceil(rule.containment * len(offsets))


def find_contamination_brute_force(docs, items, rule):
    windows = []
    for item_id, text in items:
        tokens = words(text)
        starts = range(max(len(tokens) - rule.window_words, 0) + 1) if tokens else []
        windows += [
            (item_id, tokens[start : start + rule.window_words]) for start in starts
        ]
    for doc_id, text in docs:
        tokens, matched_positions, matched_item_ids = words(text), set(), set()
        for item_id, window in (w for w in windows if not set(w[1]).isdisjoint(tokens)):
            for start in range(len(tokens) - len(window) + 1):
                if matches_window(window, tokens[start : start + len(window)], rule):
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        next_positions = {position + 1 for position in matched_positions}
        spans = list(
            zip(
                sorted(matched_positions - next_positions),
                sorted(next_positions - matched_positions),
            )
        )
        is_contaminated = bool(matched_positions) and rule.one_word_in * len(
            matched_positions
        ) >= len(tokens)
        yield doc_id, len(tokens), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), spans, is_contaminated


@pytest.mark.parametrize(
    "rule",
    [ContaminationRule(), ContaminationRule(8, 2, 0.7, 3)],
    ids=["exact", "partial"],
)
def test_matches_brute_force_on_boundary_overlapping_and_edited_passages(
    spark, rule, either_scale
):
    rng = Random(3)
    texts = [prose(rng, length, "ba be bi") for length in (40, 25, 14, 13, 12, 5)]
    items = [*enumerate(texts), (10, texts[0]), (10, texts[1]), (None, "no id")]
    items += [
        (11, None),
        (12, "?"),
        (13, "ONE"),
        (14, "größe"),
        (15, "we'll see"),
        (16, "i"),
    ]
    docs = make_edge_case_documents()
    for doc_id in range(100, 160):
        passage = rng.choice(texts).split()[rng.choice([0, 0, 1]) :][
            : rng.randint(11, 40)
        ]
        passage[rng.randrange(len(passage))] += rng.choice(["", "", "x"])
        padding = [prose(rng, rng.choice([0, 3, 150]), "ba bo") for _ in range(2)]
        docs.append(
            (doc_id, f"{padding[0]} {' -- '.join(passage).upper()}\n{padding[1]}")
        )
    result_df = contamination(
        table(spark, docs), table(spark, items, ITEMS_SCHEMA), rule
    )
    assert_rows(result_df, find_contamination_brute_force(docs, items, rule))


def test_drops_document_at_exactly_five_percent_overlap_and_preserves_other_rows(spark):
    docs = [
        (1, "w " * 20 + "leak"),
        (2, None),
        (3, "leaky"),
        (3, "leaky"),
        (1, "w " * 19 + "leak"),
    ]
    clean_df = drop_contaminated(
        table(spark, docs), table(spark, [(1, "leak")], ITEMS_SCHEMA)
    )
    assert clean_df.columns == table(spark, docs).columns
    assert_rows(clean_df, table(spark, docs[:-1]))


def test_joins_only_on_rarest_shingle_per_window(spark):
    rule = ContaminationRule(window_words=5)
    items_df = table(
        spark, [(1, "of the a rare thing"), (2, "of the a unseen thing")], ITEMS_SCHEMA
    )
    docs_df = table(
        spark, [(1, "of the a " * 50 + "a rare thing"), (2, "of the a rare thing")]
    )
    prefixes_df = decontamination._select_prefix_shingles(
        decontamination._build_benchmark_windows(items_df, rule), docs_df, [3], rule
    )
    assert rows(prefixes_df, "window", "offset") == [("of the a rare thing", 1)]


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [])]
)
def test_empty_tables(spark, docs, items):
    result_df = contamination(table(spark, docs), table(spark, items, ITEMS_SCHEMA))
    assert_rows(
        result_df, find_contamination_brute_force(docs, items, ContaminationRule())
    )


def test_benchmark_overlap_matches_sql_on_sample_documents(spark, sample_dir):
    result_df = queries.benchmark_overlap(spark, sample_dir)
    assert not result_df.where("contaminated").isEmpty()
    assert_matches_sql(result_df, queries.BENCHMARK_OVERLAP_SQL, sample_dir)
