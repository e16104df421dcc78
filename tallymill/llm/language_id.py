"""Compression-based language identification using one Zstandard dictionary per language."""

import logging
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm.tasks import prepare_session, well_formed

UNDETERMINED = "und"
MIN_MARGIN = 0.02

_MAX_MODEL_BYTES = 256 * 1024 * 1024
# Compress chunks independently; otherwise a long text would act as its own dictionary.
_CHUNK_BYTES = 2048
# Short texts carry little signal and are cheap to compress, so they use a higher compression level.
_SHORT_TEXT_BYTES = 512
_SHORT_TEXT_LEVEL = 19
_LEVEL = 5
# Padding stops zstd from storing barely compressible blocks raw, which hides small size differences.
_ZERO_PADDING = bytes(64)
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)

_log = logging.getLogger(__name__)


def fit_dictionaries(
    labelled_df: DataFrame, passages_per_language: int = 256, passage_chars: int = 512
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang``, ordered by descending text count.

    Each dictionary uses a bounded sample: one passage from each of up to ``passages_per_language``
    distinct texts. Texts and passages are selected by text hash, so duplicates and row order do not
    affect the result. Rows with a null language or no letters are ignored.
    """
    valid_df = labelled_df.where(F.col("lang").isNotNull() & _has_letter("text"))
    valid_df = valid_df.select(
        F.col("lang").cast("string"), F.xxhash64("text").alias("draw"), "text"
    )
    max_languages = _MAX_MODEL_BYTES // (4 * passages_per_language * passage_chars)
    counts_df = valid_df.groupBy("lang").agg(F.approx_count_distinct("draw", 0.02))
    text_counts = dict(counts_df.limit(max_languages + 1).collect())
    if len(text_counts) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages; use fewer or shorter passages"
        )
    if not text_counts:
        return {}

    # Prefilter to the lowest hashes per language, oversampling by about 2x.
    fractions = F.lit(
        [2 * (passages_per_language + 8) / count for count in text_counts.values()]
    )
    fraction = F.map_from_arrays(F.lit(list(text_counts)), fractions)[F.col("lang")]
    num_offsets = F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
    passage = F.substring(
        "text", F.pmod("draw", num_offsets).cast("int") + 1, passage_chars
    )
    sample_df = valid_df.where(F.col("draw") / 2.0**64 + 0.5 <= fraction).select(
        "lang", "draw", passage
    )
    passages = {
        lang: []
        for lang in sorted(text_counts, key=lambda lang: (-text_counts[lang], lang))
    }
    for lang, _, text in sorted(sample_df.distinct().collect()):
        if len(passages[lang]) < passages_per_language:
            passages[lang].append(text)
    return {lang: _normalize_text(" ".join(texts)) for lang, texts in passages.items()}


def detect_language(
    spark: SparkSession,
    text: Column | str,
    dictionaries: Mapping[str, bytes],
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Predict the language of a text column as a ``lang_pred, score, rejected`` struct.

    ``lang_pred`` is the language whose dictionary compresses the full text best; ties go to the one
    listed first. ``score`` is its margin, from 0 to 1: the fraction of bytes saved relative to the
    runner-up, or to compression without a dictionary if there is only one language. A margin below
    ``min_margin`` is ``rejected``. Texts that are null or have no letters are labelled ``und``,
    scored 0 and rejected, as are all texts if ``dictionaries`` is empty.
    """
    if sum(map(len, dictionaries.values())) > _MAX_MODEL_BYTES:
        raise ValueError("the dictionaries are too large to send to every executor")
    prepare_session(spark)
    broadcast_dicts = spark.sparkContext.broadcast(tuple(dictionaries.values()))
    labels = np.array([*dictionaries, UNDETERMINED])

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = _build_compressors(broadcast_dicts.value)
        for texts in map(well_formed, batches):
            label_ids = np.full(len(texts), -1)
            margins = np.zeros(len(texts))
            for row in (
                pc.indices_nonzero(texts.is_valid()).to_pylist()
                if broadcast_dicts.value
                else ()
            ):
                label_ids[row], margins[row] = _select_best_dictionary(
                    texts[row].as_py(), compressors
                )
            predictions = {
                "lang_pred": pa.array(labels[label_ids], pa.string()),
                "score": margins,
                "rejected": (label_ids < 0) | (margins < min_margin),
            }
            yield pa.record_batch(predictions).to_struct_array()

    return predict_language(
        F.when(_has_letter(text), F.col(text) if isinstance(text, str) else text)
    )


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id, lang_pred, score, rejected`` for each row; see ``detect_language``.

    Predictions depend only on ``text``. Duplicate rows and null ids each produce an output row.
    Empty input returns an empty DataFrame.
    """
    prediction = detect_language(docs.sparkSession, "text", dictionaries, min_margin)
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop rows whose language prediction is rejected, leaving all columns unchanged.

    Texts that are null, empty or have no letters are always dropped. If ``dictionaries`` is empty,
    all other texts are kept. Duplicate rows get the same prediction, and empty input returns an
    empty DataFrame.
    """
    if not dictionaries:
        _log.warning("no language is known, so every text with a letter is kept")
        return docs.where(_has_letter("text"))
    return docs.where(
        ~detect_language(docs.sparkSession, "text", dictionaries, min_margin)[
            "rejected"
        ]
    )


def _has_letter(text: Column | str) -> Column:
    return F.regexp_like(text, F.lit(r"\p{L}"))


def _normalize_text(text: str) -> bytes:
    """Convert to lowercase, single-spaced words. Case, digits and ASCII punctuation only add noise."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_LETTERS_ONLY).split(), b""]
    )


def _build_compressors(
    dictionaries: tuple[bytes, ...],
) -> dict[int, list[zstandard.ZstdCompressor]]:
    """Map each compression level to a list with one compressor per dictionary."""

    def build_compressor(content: bytes, level: int) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters.from_level(
            level, source_size=_CHUNK_BYTES, dict_size=len(content)
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    levels = (_SHORT_TEXT_LEVEL, _LEVEL)
    return {
        level: [build_compressor(content, level) for content in dictionaries]
        for level in levels
    }


def _select_best_dictionary(
    text: str, compressors: Mapping[int, list[zstandard.ZstdCompressor]]
) -> tuple[int, float]:
    """Return the index and margin of the dictionary that compresses the text best."""
    data, level = _normalize_text(text), _LEVEL
    if len(data) < _SHORT_TEXT_BYTES:
        data, level = data + _ZERO_PADDING, _SHORT_TEXT_LEVEL
    chunks = [
        data[offset : offset + _CHUNK_BYTES]
        for offset in range(0, len(data), _CHUNK_BYTES)
    ]

    def get_compressed_size(compressor: zstandard.ZstdCompressor) -> int:
        return sum(len(compressor.compress(chunk)) for chunk in chunks)

    sizes = list(map(get_compressed_size, compressors[level]))
    best_size, *other_sizes = sorted(sizes)
    baseline_size = (
        other_sizes[0]
        if other_sizes
        else get_compressed_size(zstandard.ZstdCompressor(level))
    )
    return sizes.index(best_size), max(0.0, 1 - best_size / baseline_size)
