"""Test license detection against Dice coefficients computed without pruning."""

import re
from itertools import pairwise
from random import Random

import pytest

from tallymill.llm import queries
from tallymill.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from tallymill.llm.licenses import read_templates, scan_licenses
from tests.llm.support import make_edge_case_documents, prose, table
from tests.support import assert_rows, physical_plan, rows


def dice(left: str, right: str) -> float:
    a, b = (
        set(pairwise(re.findall(r"[^\W_]+", text.lower()))) for text in (left, right)
    )
    return 2 * len(a & b) / (len(a) + len(b))


def get_detected_licenses(spark, texts) -> list[tuple]:
    result_df = scan_licenses(table(spark, enumerate(texts)))
    return [names for _, names in rows(result_df, "doc_id", "matches.license")]


def test_detects_each_embedded_template_without_matching_similar_licenses(spark):
    filler = prose(Random(1), 300)
    texts = [f"{filler}\n{template.text}\n{filler}" for template in STANDARD_TEMPLATES]
    assert get_detected_licenses(spark, texts) == [
        (template.license,) for template in STANDARD_TEMPLATES
    ]


def test_handles_case_comment_markers_spelling_and_multiple_licenses(spark):
    commented = "\n".join(
        f" * {line.upper()}" for line in STANDARD_TEMPLATES[0].text.split("\n")
    )
    texts = [
        f"/* Copyright 2020 Nobody\n{commented}\n */\nint main(void) {{ return 0; }}",
        "Text by us. All rights reserved. Released under the MIT Licence.",
        "The rights of all are reserved under the license.",
        "This work is licensed under the Imaginary License.",
    ]
    assert get_detected_licenses(spark, texts) == [
        ("MIT",),
        ("MIT", "All-Rights-Reserved"),
        (),
        (),
    ]


def test_reworded_license_ranks_above_its_copyright_notice(spark):
    license_text = next(
        text for name, text in STANDARD_TEMPLATES if name == "BSD-3-Clause"
    )
    text = f"Copyright Nobody.\nAll rights reserved.\n\n{license_text.replace('COPYRIGHT HOLDER', 'OWNER')}"
    assert get_detected_licenses(spark, [text]) == [
        ("BSD-3-Clause", "All-Rights-Reserved")
    ]


def test_detects_known_spdx_tags_and_line_wrapped_notices(spark):
    filler = prose(Random(2), 30)
    texts = [
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;",
        "# SPDX-License-Identifier: EPL-2.0",
        f"{filler}. Licensed under the\nApache License,\nVersion 2.0. {filler}",
    ]
    assert get_detected_licenses(spark, texts) == [("GPL-2.0",), (), ("Apache-2.0",)]


def test_reads_templates_from_directory(spark, tmp_path):
    # The document contains a slightly truncated copy of this synthetic license.
    license_text = prose(Random(3), 2000)
    (tmp_path / "House-1.0.txt").write_text(license_text)
    templates = read_templates(spark, str(tmp_path))
    assert templates == [("House-1.0", license_text)]
    result_df = scan_licenses(table(spark, [(1, license_text[500:])]), templates)
    assert rows(result_df, "license") == [("House-1.0",)]

    (tmp_path / "Huge").write_text("word " * 10**6)
    with pytest.raises(ValueError, match="too long"):
        read_templates(spark, str(tmp_path))


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_pruning_does_not_drop_matches(spark, least):
    rng = Random(7)
    vocabulary = [f"w{number}" for number in range(16)]

    def make_excerpt(mutation_rate: float) -> str:
        span = vocabulary[rng.randrange(4) : rng.randrange(5, 17)]
        return " ".join(
            "other" if rng.random() < mutation_rate else word for word in span
        )

    templates = [LicenseTemplate(f"L{number}", make_excerpt(0)) for number in range(5)]
    texts = [make_excerpt(0.07) for _ in range(200)]
    best_matches = [
        min((-dice(text, t.text), t.license) for t in templates) for text in texts
    ]
    expected = [
        (i, n, -d) if -d >= least else (i, None, None)
        for i, (d, n) in enumerate(best_matches)
    ]
    result_df = scan_licenses(table(spark, enumerate(texts)), templates, least)
    assert_rows(result_df.drop("matches"), expected)


@pytest.mark.parametrize("docs", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_texts_without_license_have_no_matches(spark, docs):
    assert_rows(
        scan_licenses(table(spark, docs)), [(i, None, None, ()) for i, _ in docs]
    )


def test_scans_sample_documents_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = queries.document_licenses(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))
    docs_df = queries.load_table(spark, sample_dir, "documents")
    licensed_df = docs_df.where(
        "text RLIKE 'icensed under|Released under|rights reserved'"
    )
    assert rows(result_df.dropna(), "doc_id") == rows(licensed_df, "doc_id") != []
