"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Its result is written as Parquet to shared
storage and read back, so losing an executor never triggers recomputation of an earlier stage.

All stages process texts without truncation and return empty output for empty input. The three
filter stages preserve all input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm.decontamination import drop_contaminated
from tallymill.llm.language_id import drop_unidentified, fit_dictionaries
from tallymill.llm.near_duplicates import drop_near_duplicates
from tallymill.llm.packing import pack_documents, explode_pieces
from tallymill.llm.queries import BYTE_TOKENIZER, load_table
from tallymill.llm.tokenization import resolve_tokenizer_path
from tallymill.plans.scratch import stores_result


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose best-matching corpus language does not clearly outscore the runner-up.

    Null and empty texts, texts without letters and ties between languages are dropped. Rows with a
    null ``lang`` are excluded from fitting but scored normally. Null ids and duplicate rows are
    also scored normally. If no row has a ``lang``, every text containing a letter is kept.
    """
    return drop_unidentified(docs, fit_dictionaries(docs))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null ids sort last. If rows are identical or tie for the smallest id, only one is kept. All null
    texts are kept, and empty texts are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the ``benchmark`` table.

    Only the text is checked, so null ids and duplicate rows get no special handling. Null and empty
    texts are kept, and null and empty benchmark items match nothing.
    """
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return one row per piece, with its ids.

    A null or empty text yields only the end token, and a long text spans multiple sequences. Null
    ids sort first, ties on id are broken by text, and duplicate rows are all packed. Other input
    columns are dropped.
    """
    return explode_pieces(pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER)))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = load_table(spark, sf_dir, "documents")
    previous_result = None
    for _, stage in STAGES:
        stage_result = stores_result(stage)(spark, docs, sf_dir)
        if previous_result:
            previous_result.discard()
        docs = stage_result.rows
        previous_result = stage_result
    return docs
