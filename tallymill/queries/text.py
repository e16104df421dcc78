"""Queries over ``corpus_lines``, ``count_lines`` and ``documents``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.words import UNICODE_WORD_PATTERN
from tallymill.jobs import text as jobs
from tallymill.jobs.refresh import WordTotals
from tallymill.operators import text, vocabulary
from tallymill.plans.scratch import scratch_path
from tallymill.queries.common import as_files, words_sql
from tallymill.sources.parsing import parse_valid_counts
from tallymill.sources.readers import read_counts, stream_text
from tallymill.sources.tables import read_repartitioned, read_table
from tallymill.sources.writers import write_text
from tallymill.streaming.runner import UNTIL_DONE
from tallymill.streaming.words import start_word_counts

_WITH_WORDS = f"""
WITH split AS (SELECT line_id, file_name, {words_sql("line")} AS words FROM corpus_lines),
tokens AS (
    SELECT line_id, file_name, generate_subscripts(words, 1)::INT AS place, unnest(words) AS word
    FROM split
), counts AS (SELECT word, count(*) AS word_count FROM tokens GROUP BY word)"""


def _read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "corpus_lines")


def corpus_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, with its line ID and position in the line."""
    return text.tokenize(_read_corpus(spark, data_dir)).select(
        "line_id", "place", "word"
    )


CORPUS_TOKENS_SQL = f"{_WITH_WORDS} SELECT line_id, place, word FROM tokens"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token, with its document ID and position in the document."""
    documents_df = read_repartitioned(spark, data_dir, "documents")
    return text.tokenize(documents_df, "text").select("doc_id", "place", "word")


DOCUMENT_TOKENS_SQL = f"""
SELECT doc_id, generate_subscripts(words, 1)::INT AS place, unnest(words) AS word
FROM (SELECT doc_id, {words_sql("text")} AS words FROM documents)"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the corpus."""
    return text.word_counts(_read_corpus(spark, data_dir))


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job on the corpus as text files and read back its output."""
    output_path = scratch_path(spark, "word-counts")
    with as_files(_read_corpus(spark, data_dir), write_text) as input_path:
        jobs.count_words(spark, input_path, output_path)
    return read_counts(spark, output_path)


WORD_COUNTS_SQL = f"{_WITH_WORDS} SELECT * FROM counts"


def word_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word length in the corpus."""
    return text.compute_word_length_distribution(word_counts(spark, data_dir))


CORPUS_WORD_LENGTHS_SQL = f"""{_WITH_WORDS}
SELECT length(word)::INT AS word_length, count(*) AS occurrences FROM tokens GROUP BY ALL"""


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words in the corpus."""
    return text.get_top_words(word_counts(spark, data_dir))


TOP_WORDS_SQL = f"""{_WITH_WORDS}
SELECT row_number() OVER (ORDER BY word_count DESC, word)::INT AS place, word, word_count
FROM counts QUALIFY place <= 20"""


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and distinct word counts for the corpus."""
    return text.compute_corpus_stats(word_counts(spark, data_dir))


CORPUS_STATS_SQL = f"""{_WITH_WORDS}
SELECT count(*) AS total_words, count(DISTINCT word) AS unique_words FROM tokens"""


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the partial counts into files with one line per word and read them back."""
    output_path = scratch_path(spark, "merged-counts")
    jobs.compact_counts(read_table(spark, data_dir, "count_lines"), output_path)
    return read_counts(spark, output_path)


MERGED_COUNTS_SQL = r"""
SELECT word, sum(n)::BIGINT AS word_count
FROM (
    SELECT split_part(line, chr(9), 1) AS word,
        try_cast(regexp_extract(line, '^[^\t]*\t\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS n
    FROM count_lines
)
WHERE n IS NOT NULL GROUP BY word"""


def word_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word length distribution job on count files and read back its output."""
    output_path = scratch_path(spark, "word-lengths")
    with as_files(read_table(spark, data_dir, "count_lines"), write_text) as input_path:
        jobs.count_lengths(spark, f"{input_path}/part-*", output_path)
    return read_counts(spark, output_path).select(
        F.col("word").cast("int").alias("word_length"),
        F.col("word_count").alias("occurrences"),
    )


RECORDED_WORD_LENGTHS_SQL = f"""
SELECT length(word)::INT AS word_length, sum(word_count)::BIGINT AS occurrences
FROM ({MERGED_COUNTS_SQL}) GROUP BY ALL"""


def word_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text report from count files and read back its top words and totals."""
    output_path = scratch_path(spark, "word-report")
    with as_files(read_table(spark, data_dir, "count_lines"), write_text) as input_path:
        jobs.write_report(spark, f"{input_path}/part-*", output_path)
    return (
        jobs.read_report(spark, output_path)
        .select("*", F.posexplode("top").alias("index", "entry"))
        .select(
            (F.col("index") + 1).alias("place"),
            "entry.*",
            "total_words",
            "unique_words",
        )
    )


WORD_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY word_count DESC, word)::INT AS place, word, word_count,
    sum(word_count) OVER ()::BIGINT AS total_words, count(*) OVER () AS unique_words
FROM ({MERGED_COUNTS_SQL}) QUALIFY place <= 20"""


def text_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three text stages and union the resulting word lengths, top words and totals."""
    output_path = scratch_path(spark, "text-analysis")
    with as_files(_read_corpus(spark, data_dir), write_text) as input_path:
        jobs.analyse_text(spark, input_path, output_path)
    lengths_df = read_counts(spark, f"{output_path}/{jobs.LENGTHS_FOLDER}")
    report_df = jobs.read_report(spark, f"{output_path}/{jobs.REPORT_FOLDER}")
    totals_df = report_df.unpivot(
        [], ["total_words", "unique_words"], "label", "amount"
    )
    return (
        lengths_df.select(F.lit("length"), "*")
        .union(report_df.select(F.lit("top"), F.inline("top")))
        .union(totals_df.select(F.lit("total"), "*"))
        .toDF("section", "label", "amount")
    )


TEXT_ANALYSIS_SQL = f"""{_WITH_WORDS}
SELECT 'length' AS section, length(word)::VARCHAR AS label, count(*) AS amount
FROM tokens GROUP BY ALL
UNION ALL (SELECT 'top', word, word_count FROM counts ORDER BY word_count DESC, word LIMIT 20)
UNION ALL SELECT 'total', 'total_words', count(*) FROM tokens
UNION ALL SELECT 'total', 'unique_words', count(*) FROM counts"""


def word_counts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the totals from the partial counts, then incrementally add the corpus word counts."""
    totals = WordTotals(spark, scratch_path(spark, "word-totals"))
    totals.initialise(parse_valid_counts(read_table(spark, data_dir, "count_lines")))
    totals.refresh(_read_corpus(spark, data_dir))
    return totals.read()


REFRESHED_COUNTS_SQL = f"""{_WITH_WORDS}
SELECT word, stored.word_count AS old_count, coalesce(counts.word_count, 0) AS added,
    coalesce(old_count, 0) + added AS word_count
FROM ({MERGED_COUNTS_SQL}) AS stored FULL JOIN counts USING (word)"""


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the corpus as text files into a table of occurrence and line counts per word."""
    with as_files(_read_corpus(spark, data_dir), write_text) as input_path:
        output_path = scratch_path(spark, "word-stream")
        return start_word_counts(
            stream_text(spark, input_path), output_path, UNTIL_DONE
        ).result()


WORD_AND_LINE_COUNTS_SQL = f"""{_WITH_WORDS}
SELECT word, count(*) AS word_count, count(DISTINCT line_id) AS line_count
FROM tokens GROUP BY word"""


def file_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the totals, vocabulary size, mean word length and top word per corpus file."""
    return vocabulary.compute_file_word_stats(_read_corpus(spark, data_dir))


FILE_WORD_STATS_SQL = f"""{_WITH_WORDS},
per_file AS (
    SELECT file_name, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS files
    FROM tokens GROUP BY file_name, word
)
SELECT file_name, line_count, coalesce(sum(n), 0)::BIGINT AS total_words,
    count(word) AS unique_words, count(*) FILTER (files = 1) AS own_words,
    sum(n * length(word)) / sum(n) AS avg_word_length, first(word ORDER BY n DESC, word) AS top_word
FROM (SELECT file_name, count(*) AS line_count FROM corpus_lines GROUP BY ALL)
LEFT JOIN per_file USING (file_name) GROUP BY ALL"""


def top_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words and totals per language, without splitting accented words."""
    documents_df = read_repartitioned(spark, data_dir, "documents")
    return vocabulary.get_top_words_by_group(documents_df, "lang", "text")


TOP_WORDS_BY_LANGUAGE_SQL = f"""
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word)::INT AS place,
    word, count(*) AS word_count, sum(count(*)) OVER (PARTITION BY lang)::BIGINT AS total_words,
    count(*) OVER (PARTITION BY lang) AS unique_words
FROM (SELECT lang, unnest({words_sql("text", UNICODE_WORD_PATTERN)}) AS word FROM documents)
GROUP BY lang, word QUALIFY place <= 20"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and compute the cumulative corpus coverage at each rank."""
    return vocabulary.compute_word_rank_coverage(word_counts(spark, data_dir))


WORD_RANK_COVERAGE_SQL = f"""{_WITH_WORDS}
SELECT *, row_number() OVER ranked AS place,
    sum(word_count) OVER ranked::BIGINT AS cumulative_count,
    cumulative_count / sum(word_count) OVER () AS coverage
FROM counts WINDOW ranked AS (ORDER BY word_count DESC, word)"""


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for bigrams that occur at least twice in the corpus."""
    return vocabulary.count_bigrams(_read_corpus(spark, data_dir))


WORD_PAIR_COUNTS_SQL = f"""{_WITH_WORDS},
pairs AS (
    SELECT word AS first_word,
        lead(word) OVER (PARTITION BY file_name ORDER BY line_id, place) AS second_word
    FROM tokens
)
SELECT first_word, second_word, count(*) AS pair_count,
    count(*) / sum(count(*)) OVER (PARTITION BY first_word) AS follow_share
FROM pairs WHERE second_word IS NOT NULL GROUP BY first_word, second_word QUALIFY pair_count >= 2"""
