"""Licence detection by template matching, using the Dice coefficient of word bigrams.

The scan is a single column expression, so it needs no shuffle and no Python on the executors.

With a threshold t, a passage of a bigrams can match a template of b only if they share at least
b·t/(2 - t), and only if a lies between that and b·(2 - t)/t. The first bound (overlap filter)
prunes nearly all templates at the document level, so few texts need to be split into passages. The
second (length filter) prunes the remaining templates for each passage.
"""

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate

MIN_DICE = 0.8

# Templates are embedded in the query plan as literals, so their total length is capped.
_MAX_TEMPLATE_CHARS = 4_000_000
_SPELLINGS = {"licence": "license", "https": "http"}
# Patterns that split a text into lines, sentences, sentences within lines, and paragraphs.
_PASSAGE_BREAKS = (r"\R", r"(?<=[.!?])\s", r"\R|(?<=[.!?])\s", r"\n[^\p{L}\p{N}\n]*+\n")
_GAP = "\x00"
_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = STANDARD_TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Detect licences and return ``doc_id, license, dice, matches`` for each row.

    ``matches`` holds the best ``license, dice, passage`` for each licence found; the ``license`` and
    ``dice`` columns come from its first element. Matches are sorted by descending shared bigram
    count, so a full licence text outranks an "All rights reserved" line above it. Ties are broken by
    higher Dice coefficient, then by licence name. A passage is the full text, a paragraph, a line, a
    sentence or a run of licence-like lines. Each passage matches only its closest template.

    Texts without a licence, including null and empty texts, get no matches and a null licence.
    Long texts are not truncated. Duplicate rows and null ids each produce an output row. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    matches = license_matches(docs.sparkSession, F.col("text"), templates, min_dice)
    # Wrap in explode so the optimizer does not recompute the matches for every reference.
    matches_df = docs.select("doc_id", F.explode(F.array(matches)).alias("matches"))
    best = F.get("matches", 0)
    return matches_df.select(
        "doc_id", best.license.alias("license"), best.dice.alias("dice"), "matches"
    )


def read_templates(spark: SparkSession, path: str) -> list[LicenseTemplate]:
    """Load one template per text file at a path or glob, named after the file without ``.txt``."""
    files_df = spark.read.format("binaryFile").load(path)
    _validate_template_length(files_df.agg(F.zeroifnull(F.sum("length"))).first()[0])
    name = F.regexp_extract("path", r"([^/]+?)(\.txt)?$", 1)
    return sorted(
        map(
            LicenseTemplate._make,
            files_df.select(name, F.make_valid_utf8("content")).collect(),
        )
    )


def license_matches(
    spark: SparkSession,
    text: Column,
    templates: Sequence[LicenseTemplate],
    min_dice: float = MIN_DICE,
) -> Column:
    """Build the ``matches`` array described in ``scan_licenses`` for any text column."""
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    catalog, vocabulary = _compile_templates(spark, templates)
    min_overlap_ratio = min_dice / (2 - min_dice) - _TOLERANCE

    def select_candidates(known_bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            min_overlap = F.size(template.bigrams) * min_overlap_ratio
            overlap = F.size(F.array_intersect(template.bigrams, known_bigrams))
            return (F.size(known_bigrams) >= min_overlap) & (overlap >= min_overlap)

        return F.filter(catalog, has_min_overlap)

    def find_matches(candidates: Column) -> Column:
        def match_passage(passage: Column) -> Column:
            return _let(
                _distinct_bigrams(passage),
                partial(_find_closest_template, candidates, min_overlap_ratio, passage),
            )

        matches = F.transform(_extract_passages(text, candidates), match_passage)
        ranked = F.sort_array(
            F.filter(matches, lambda match: -match.rank >= min_dice - _TOLERANCE)
        )
        return F.when(
            F.size(candidates) > 0, _let(ranked, _best_per_license)
        ).otherwise(F.array())

    known_bigrams = F.array_intersect(_bigram_sequence(text), vocabulary)
    return _let(_let(known_bigrams, select_candidates), find_matches)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _bigram_sequence(text: Column) -> Column:
    """Hash each word bigram after normalizing case, punctuation and spelling variants."""
    normalized = F.lower(text)
    for variant, canonical in _SPELLINGS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(canonical))

    def hash_bigrams(words: Column) -> Column:
        count = F.greatest(F.size(words) - 1, F.lit(0))
        return F.transform(
            F.slice(words, 2, count), lambda word, i: F.xxhash64(words[i], word)
        )

    return _let(
        F.regexp_extract_all(normalized, F.lit(r"[\p{L}\p{N}]+"), 0), hash_bigrams
    )


def _distinct_bigrams(text: Column) -> Column:
    return F.array_distinct(_bigram_sequence(text))


def _json_literal(value: object, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _validate_template_length(length: int) -> None:
    if length > _MAX_TEMPLATE_CHARS:
        raise ValueError(
            "the templates are too long; scan for them in several portions"
        )


def _compile_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[Column, Column]:
    """Return two literal columns: the templates as ``license, bigrams``, and their bigram vocabulary."""
    _validate_template_length(sum(len(template.text) for template in templates))
    texts = _json_literal(
        [template._asdict() for template in templates],
        "array<struct<license string, text string>>",
    )
    templates_df = spark.range(1, numPartitions=1).select(F.inline(texts))
    hashed_rows = templates_df.select(
        "license", _distinct_bigrams(F.col("text")).alias("bigrams")
    ).collect()
    catalog = [row.asDict() for row in hashed_rows if row.bigrams]
    vocabulary = sorted(
        {bigram for template in catalog for bigram in template["bigrams"]}
    )
    return (
        _json_literal(catalog, "array<struct<license string, bigrams array<long>>>"),
        _json_literal(vocabulary, "array<long>"),
    )


def _extract_passages(text: Column, candidates: Column) -> Column:
    """Split a text into the distinct passages to compare against the templates."""

    def extract_matching_spans(vocabulary: Column) -> Column:
        def is_license_like(own: Column) -> Column:
            return 2 * F.size(F.array_intersect(vocabulary, own)) >= F.size(own)

        def mask_unmatched_line(line: Column) -> Column:
            return F.when(
                _let(_distinct_bigrams(line), is_license_like), line
            ).otherwise(_GAP)

        return F.split(
            F.array_join(F.transform(F.split(text, "\n"), mask_unmatched_line), "\n"),
            _GAP,
        )

    license_spans = _let(
        F.array_distinct(F.flatten(candidates.bigrams)), extract_matching_spans
    )
    passages = F.concat(
        F.array(text),
        license_spans,
        *(F.split(text, pattern) for pattern in _PASSAGE_BREAKS),
    )
    return F.array_distinct(
        F.transform(passages, lambda passage: F.btrim(passage, F.lit(" \t\r\n")))
    )


def _find_closest_template(
    candidates: Column, least_share: float, passage: Column, own: Column
) -> Column:
    """Return ``rank, license, passage, shared`` for the template most similar to the passage.

    ``rank`` is the negated Dice coefficient. ``own`` holds the passage's distinct bigrams, and
    ``least_share`` is the minimum size ratio for the length filter.
    """

    def has_similar_size(template: Column) -> Column:
        sizes = F.size(own), F.size(template.bigrams)
        return F.least(*sizes) >= F.greatest(*sizes) * least_share

    def score_template(template: Column) -> Column:
        overlap = F.size(F.array_intersect(own, template.bigrams))
        dice = 2 * overlap / (F.size(own) + F.size(template.bigrams))
        rank = (-dice).alias("rank")
        name = template.license.alias("license")
        return F.struct(rank, name, passage.alias("passage"), overlap.alias("shared"))

    return F.array_min(
        F.transform(F.filter(candidates, has_similar_size), score_template)
    )


def _best_per_license(ranked: Column) -> Column:
    def is_first_for_license(match: Column, index: Column) -> Column:
        return F.array_position(ranked.license, match.license) == index + 1

    def format_match(match: Column) -> Column:
        dice = (-match.rank).alias("dice")
        return F.struct(
            match.license.alias("license"), dice, match.passage.alias("passage")
        )

    sorted_by_overlap = F.array_sort(
        F.filter(ranked, is_first_for_license), lambda a, b: b.shared - a.shared
    )
    return F.transform(sorted_by_overlap, format_match)
