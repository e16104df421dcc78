"""Predefined queries that run the operators on a Parquet data directory with production settings.

Queries that can be expressed in plain SQL have a DuckDB equivalent in a ``*_SQL`` constant.
"""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.llm import warc
from tallymill.llm.decontamination import contamination
from tallymill.llm.language_id import fit_dictionaries, identify_languages
from tallymill.llm.licenses import scan_licenses
from tallymill.llm.near_duplicates import near_duplicate_classes
from tallymill.llm.packing import pack_documents, explode_pieces
from tallymill.llm.shingles import WORD_PATTERN
from tallymill.llm.token_counts import count_tokens
from tallymill.llm.token_files import read_token_files, write_token_files
from tallymill.llm.tokenization import resolve_tokenizer_path
from tallymill.llm.top_k import quantize, top_k_search
from tallymill.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tallymill.plans.scratch import scratch_path
from tallymill.sources.tables import table_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors of every 20th embedding by quantized inner product."""
    vectors = quantize(load_table(spark, data_dir, "embeddings"), scale=64)
    return top_k_search(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT row_number() OVER () AS position, vec_id,
        list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.position, q.vec_id AS query_id, c.vec_id,
        list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY position ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with revisit records and return the records read back."""
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(
        load_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )

    def extract_page_id(field: str) -> Column:
        return F.col("fields")[field.lower()].cast("long")

    return warc.get_recovered_records(warc.scan_archives(spark, archive_dir)).select(
        extract_page_id(warc.PAGE_ID_FIELD).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id(warc.ORIGINAL_PAGE_ID_FIELD).alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT *, sha1(payload) AS digest, max(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + (('0x' || substr(digest, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) % 32
    ]), '') AS payload_digest,
    if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM payloads"""


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to Parquet and return each document's offset, token count and checksum."""
    dataset_dir = scratch_path(spark, "tokens")
    docs = load_table(spark, data_dir, "documents")
    write_token_files(
        docs, dataset_dir, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1
    )

    @F.arrow_udf("long")
    def compute_crc32(token_lists: pa.Array) -> pa.Array:
        ids = token_lists.flatten().to_numpy().astype("<u4")
        ends = np.cumsum(token_lists.value_lengths().to_numpy())
        return pa.array(
            [zlib.crc32(tokens) for tokens in np.split(ids, ends)[:-1]], pa.int64()
        )

    ids_crc32 = compute_crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, dataset_dir).select(
        "doc_id", "start", "n_tokens", ids_crc32
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three of four folds."""
    docs = load_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    predictions = identify_languages(docs, fit_dictionaries(docs.where(fold != 2)))
    held_out = fold.eqNullSafe(2).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, along with the matching passages."""
    return scan_licenses(load_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


_WORDS_SQL = f"""coalesce(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{WORD_PATTERN}'
), [])"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS position, doc_id, {_WORDS_SQL} AS words FROM documents
), windows AS (
    SELECT item_id, least(len(words), 13) AS width, words[first:first + 12] AS run
    FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark),
        generate_series(1, greatest(len(words) - 12, 1)) AS firsts(first)
    WHERE len(words) > 0
), runs AS (
    SELECT position, width, unnest(generate_series(1, len(words) - width + 1)) AS first,
        unnest([words[i:i + width - 1] FOR i IN generate_series(1, len(words) - width + 1)]) AS run
    FROM docs, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT position, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM (
        SELECT position, item_id, unnest(range(first, first + width)) AS word
        FROM runs JOIN windows USING (width, run)
    ) GROUP BY position
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (position)"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to models trained from the rules."""
    return classify_urls(load_table(spark, data_dir, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return one row per piece with its checksum."""
    docs = load_table(spark, data_dir, "documents")
    return explode_pieces(
        pack_documents(docs, resolve_tokenizer_path(BYTE_TOKENIZER))
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(load_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over 1024 tokens."""
    docs = load_table(spark, data_dir, "documents")
    return count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER), limit=1024)
