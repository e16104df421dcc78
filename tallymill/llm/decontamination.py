"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows of 13 words, and each window is represented as a
set of positional word shingles. A text span that contains enough of that set must contain one of
the window's few rarest shingles, its prefix, so only those are joined to the corpus. Each match
gives a candidate alignment for the window. Out-of-bounds alignments are pruned, and the rest are
verified word by word. Hashes are used only for candidate generation.
"""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.fingerprints import fingerprint, unique_column_name
from tallymill.llm.shingles import WordBatch, split_words, extract_words
from tallymill.llm.tasks import to_list_array, map_texts
from tallymill.plans.joins import lookup_join, selective_join
from tallymill.plans.scratch import ScratchTable, stores_result

# Tasks prefilter shingles with a Bloom filter of this many 64-bit words. A larger benchmark lets
# more false positives through to the join but does not affect correctness. A hash's low bits select
# a word, and its bits at these shifts select four bits within that word.
_BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_HASH_SHIFTS = (32, 38, 44, 50)

_PROBE_SCHEMA = """doc_id long, fingerprint binary, n_words long,
    probes array<struct<shingle long, position long, context_start long, context string>>"""


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a benchmark window and for flagging a text as contaminated.

    A window matches a span of the same length that has at least a ``containment`` fraction of its
    shingles at the same positions; 1 requires an exact match. A text is contaminated if matches
    cover at least one in ``one_word_in`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 3
    containment: float = 1.0
    one_word_in: int = 20


def contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` for each row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``; an item shorter than a window is a single window.
    ``spans`` lists the zero-based ``start, stop`` ranges of matched words, and ``item_ids`` lists
    the distinct benchmark items that they matched.

    Null and empty texts have no words, in either input. An item with a null id still matches but is
    not listed. Texts are never truncated. Duplicate rows and null ids in ``docs`` each get an
    output row. Other columns are ignored, and an empty benchmark flags nothing.
    """
    return _flag_contamination(docs, benchmark, rule).rows.drop("fingerprint")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the uncontaminated rows, with all their columns unchanged.

    Edge cases are handled as in ``contamination``: null and empty texts are kept, and duplicates
    are either all kept or all dropped.
    """
    join_key = unique_column_name(docs, "fingerprint")
    report = _flag_contamination(docs, benchmark, rule).rows
    contaminated_keys = (
        report.where("contaminated")
        .select(F.col("fingerprint").alias(join_key))
        .distinct()
    )
    keyed_docs = docs.withColumn(join_key, fingerprint("text"))
    return selective_join(keyed_docs, contaminated_keys, [join_key], "left_anti").drop(
        join_key
    )


@stores_result
def _flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    windows = ScratchTable(_build_benchmark_windows(benchmark, rule))
    width = F.least("length", F.lit(rule.shingle_words))
    widths = windows.rows.agg(F.collect_set(width)).first()[0]
    prefixes = ScratchTable(_select_prefix_shingles(windows.rows, docs, widths, rule))

    probe_batch = functools.partial(
        _extract_probes, _build_bloom_filter(prefixes.rows), widths, rule.window_words
    )
    join_key = fingerprint("text").alias("fingerprint")
    texts = docs.select(F.col("doc_id").cast("long"), join_key, "text")
    doc_probes = ScratchTable(map_texts(texts, probe_batch, _PROBE_SCHEMA)).rows
    probes = doc_probes.select("fingerprint", "n_words", F.inline("probes")).distinct()
    matches = _verify_candidates(
        lookup_join(probes, prefixes, ["shingle"], costly_facts=True), rule
    )
    hits = ScratchTable(_aggregate_hits(matches, windows))

    doc_hits = lookup_join(doc_probes.drop("probes"), hits, ["fingerprint"], "left")
    array_columns = [
        F.coalesce(name, F.array()).alias(name) for name in ("item_ids", "spans")
    ]
    n_hit = F.zeroifnull("n_hit")
    is_contaminated = (
        (n_hit > 0) & (rule.one_word_in * n_hit >= F.col("n_words"))
    ).alias("contaminated")
    return doc_hits.select(
        "fingerprint",
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        *array_columns,
        is_contaminated,
    )


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return ``window, length, item_ids`` for each distinct window, its words joined by spaces."""
    words = extract_words(F.make_valid_utf8("text")).alias("words")
    items = benchmark.select("item_id", words).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(rule.window_words))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    texts = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, length), " ")
    )
    windows = items.select(
        "item_id", length.alias("length"), F.explode(texts).alias("window")
    )
    return windows.groupBy("window", "length").agg(
        F.collect_set("item_id").alias("item_ids")
    )


def _shingle_count(rule: ContaminationRule) -> Column:
    return F.greatest(F.col("length") - rule.shingle_words + 1, F.lit(1))


def _min_matching_shingles(rule: ContaminationRule) -> Column:
    return F.greatest(F.ceil(_shingle_count(rule) * rule.containment - 1e-9), F.lit(1))


def _select_prefix_shingles(
    windows: DataFrame, docs: DataFrame, widths: Sequence[int], rule: ContaminationRule
) -> DataFrame:
    """Return ``shingle, window, length, offset`` for prefix shingles that occur in the corpus."""

    def extract_window_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(batch["text"])
        positions, hashes = words.shingles(rule.shingle_words, short_texts=True)
        window_indices = words.owners(positions)
        rows = batch.take(window_indices).rename_columns(["window", "length"])
        rows = rows.append_column(
            "offset", pa.array(positions - words.offsets[window_indices])
        )
        return rows.append_column("shingle", pa.array(hashes.view(np.int64)))

    texts = windows.select(F.col("window").alias("text"), "length")
    schema = "window string, length int, offset long, shingle long"
    shingles = ScratchTable(map_texts(texts, extract_window_shingles, schema)).rows

    count_batch = functools.partial(
        _count_shingles, _build_bloom_filter(shingles), widths
    )
    counts = map_texts(docs.select("text"), count_batch, "shingle long, frequency long")
    counts = counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))
    rarest_first = Window.partitionBy("window").orderBy(
        "frequency", "shingle", "offset"
    )
    ranked = lookup_join(shingles, counts, ["shingle"], "left")
    ranked = ranked.withColumn("rank", F.row_number().over(rarest_first))
    in_prefix = F.col("rank") <= _shingle_count(rule) - _min_matching_shingles(rule) + 1
    return ranked.where(in_prefix & F.col("frequency").isNotNull()).drop(
        "rank", "frequency"
    )


def _build_bloom_filter(shingles: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter containing every ``shingle``."""
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    )
    word_index = F.col("shingle").bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    word_masks = shingles.groupBy(word_index).agg(F.bit_or(F.expr(mask))).toArrow()
    bitmap = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bitmap[word_masks.column(0).to_numpy()] = word_masks.column(1).to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bitmap)


def _apply_bloom_filter(
    words: WordBatch, sieve: Broadcast, widths: Sequence[int]
) -> np.ndarray:
    """Return the shingles that pass the Bloom filter as two rows: ascending positions and hashes."""
    candidates = [np.zeros((2, 0), np.int64)]
    for width in widths:
        positions, hashes = words.shingles(width)
        signed_hashes = hashes.view(np.int64)
        bloom_words = sieve.value[signed_hashes & (_BLOOM_FILTER_WORDS - 1)]
        passed = np.flatnonzero(bloom_words)
        for shift in _BLOOM_HASH_SHIFTS:
            passed = passed[
                bloom_words[passed] >> (signed_hashes[passed] >> shift & 63) & 1 == 1
            ]
        candidates.append(np.stack([positions[passed], signed_hashes[passed]]))
    merged = np.concatenate(candidates, axis=1)
    return merged[:, np.argsort(merged[0])]


def _count_shingles(sieve: Broadcast, widths: Sequence[int], batch: pa.RecordBatch):
    _, hashes = _apply_bloom_filter(split_words(batch["text"]), sieve, widths)
    return pa.record_batch(
        list(np.unique(hashes, return_counts=True)), ["shingle", "frequency"]
    )


def _extract_probes(
    sieve: Broadcast, widths: Sequence[int], reach: int, batch: pa.RecordBatch
):
    """Return each text's candidate prefix shingles, each with the context a window could cover."""
    words = split_words(batch["text"])
    positions, hashes = _apply_bloom_filter(words, sieve, widths)
    doc_indices = words.owners(positions)
    doc_starts = words.offsets[doc_indices]
    first_indices = np.maximum(positions - reach + 1, doc_starts)
    last_indices = np.minimum(positions + reach, words.offsets[doc_indices + 1]) - 1
    contexts = [
        words.folded[start:end]
        for start, end in zip(words.starts[first_indices], words.ends[last_indices])
    ]
    probes = pa.record_batch(
        {
            "shingle": hashes,
            "position": positions - doc_starts,
            "context_start": first_indices - doc_starts,
            "context": pa.array(contexts, pa.binary()).view(pa.string()),
        }
    )
    probes_per_doc = to_list_array(
        probes.to_struct_array(), np.searchsorted(positions, words.offsets)
    )
    rows = batch.drop_columns("text").append_column(
        "n_words", pa.array(np.diff(words.offsets))
    )
    return rows.append_column("probes", probes_per_doc)


def _verify_candidates(candidates: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Return ``fingerprint, window, start, stop`` for the candidates that are true matches."""
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    context_offset = F.greatest(start - F.col("context_start"), F.lit(0)).cast("int")
    span_words = F.slice(F.split("context", " +"), context_offset + 1, length)

    def compare_words(word: Column, expected: Column) -> Column:
        return F.when(word == expected, "=").otherwise("x")

    # A shingle matches at its position when all of its consecutive words match.
    match_mask = F.array_join(
        F.zip_with(span_words, F.split("window", " "), compare_words), ""
    )
    shingle_pattern = F.repeat(F.lit("="), F.least(length, F.lit(rule.shingle_words)))
    match_count = F.regexp_count(
        match_mask, F.concat(F.lit("(?="), shingle_pattern, F.lit(")"))
    )
    matches = candidates.where(
        in_bounds & (match_count >= _min_matching_shingles(rule))
    )
    stop = (start + length).alias("stop")
    return matches.select("fingerprint", "window", start.alias("start"), stop)


def _aggregate_hits(matches: DataFrame, windows: ScratchTable) -> DataFrame:
    """Return ``fingerprint, n_hit, item_ids, spans`` for each text with at least one match."""
    items = windows.select("window", "item_ids")
    item_matches = lookup_join(matches, items, ["window"], costly_facts=True)

    def collect_sorted_union(arrays: Column | str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    hit_positions = collect_sorted_union(F.sequence("start", F.col("stop") - 1)).alias(
        "hit"
    )
    hits = item_matches.groupBy("fingerprint").agg(
        hit_positions, collect_sorted_union("item_ids").alias("item_ids")
    )
    next_positions = F.transform("hit", lambda position: position + 1)
    starts = F.array_except("hit", next_positions)
    stops = F.array_except(next_positions, "hit")
    spans = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
    )
    n_hit = F.size("hit").cast("long").alias("n_hit")
    return hits.select("fingerprint", n_hit, "item_ids", spans.alias("spans"))
