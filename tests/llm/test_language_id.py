"""Test compression-based language identification on held-out and edge-case texts."""

import zlib
from random import Random

import pytest

from tallymill.llm import queries
from tallymill.llm.language_id import (
    drop_unidentified,
    fit_dictionaries,
    identify_languages,
)
from tests.llm.support import prose, table
from tests.support import assert_rows, rows

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": "ta re mi so la ne", "bb": "gür zwo pf ach ist ek"}


def labelled() -> list[tuple]:
    rng = Random(1)
    return [
        (i, prose(rng, 80, SYLLABLES[lang]), lang)
        for i, lang in enumerate(["aa", "bb", "bb"] * 12)
    ]


@pytest.fixture(scope="module")
def dictionaries(spark):
    invalid_docs = [(50, None, "cc"), (51, "1 2 3", "cc"), (52, "no language", None)]
    return fit_dictionaries(table(spark, labelled() + invalid_docs, LABELLED_SCHEMA))


def test_identifies_clear_texts_and_rejects_ambiguous_or_non_alphabetic_texts(
    spark, dictionaries
):
    rng = Random(2)
    aa_text, bb_text = (prose(rng, 60, syllables) for syllables in SYLLABLES.values())
    mixed_text = aa_text * 20 + prose(rng, 40_000, SYLLABLES["bb"])
    docs = [
        (1, aa_text),
        (1, aa_text),
        (None, bb_text),
        (2, aa_text.upper().replace(" ", "!! ")),
    ]
    docs += [(3, mixed_text), (4, "ж"), (5, None), (6, ""), (7, "12 + 3 ✓")]
    result_df = identify_languages(table(spark, docs), dictionaries)
    assert rows(result_df, "doc_id", "lang_pred", "rejected") == [
        *[(None, "bb", False), (1, "aa", False), (1, "aa", False), (2, "aa", False)],
        *[
            (3, "bb", False),
            (4, "bb", True),
            (5, "und", True),
            (6, "und", True),
            (7, "und", True),
        ],
    ]
    assert all(
        (0.1 < score < 1) != rejected
        for score, rejected in rows(result_df, "score", "rejected")
    )
    assert_rows(
        drop_unidentified(table(spark, docs), dictionaries), table(spark, docs[:5])
    )


def test_training_sample_is_bounded_and_ignores_duplicates_and_row_order(spark):
    def fit(docs):
        labelled_df = table(spark, docs, LABELLED_SCHEMA)
        return fit_dictionaries(labelled_df, passages_per_language=3, passage_chars=40)

    fitted = fit(labelled())
    assert list(fitted) == ["bb", "aa"] and 100 < len(fitted["aa"]) < 130
    assert fit(labelled()[::-1] + labelled()[:1] * 50) == fitted


def test_single_language_is_scored_against_no_dictionary_baseline(spark, dictionaries):
    docs = [
        (lang == "aa", prose(Random(3), 60, syllables))
        for lang, syllables in SYLLABLES.items()
    ]
    single_dictionary = {"aa": dictionaries["aa"]}
    result_df = identify_languages(
        table(spark, docs, "doc_id boolean, text string"), single_dictionary
    )
    assert rows(result_df, "doc_id", "rejected") == [(False, True), (True, False)]


def test_empty_tables(spark, dictionaries):
    empty_df = table(spark, [], LABELLED_SCHEMA)
    assert rows(identify_languages(empty_df, dictionaries)) == []
    result_df = identify_languages(
        table(spark, [(1, "text")]), fit_dictionaries(empty_df)
    )
    assert rows(result_df) == [(1, "und", 0.0, True)]


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    docs_df = queries.load_table(spark, sample_dir, "documents")
    predictions = (
        queries.document_languages(spark, sample_dir).join(docs_df, "doc_id").toPandas()
    )
    assert predictions["held_out"].tolist() == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in predictions["doc_id"]
    ]
    held_out = predictions[predictions["held_out"]]
    is_correct = held_out["lang_pred"] == held_out["lang"]
    assert is_correct.mean() > 0.97 and is_correct[~held_out["rejected"]].mean() > 0.99
    assert held_out["rejected"].mean() < 0.03
