"""Jobs that turn text files into word counts, a word-length distribution and a frequency report."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.words import ASCII_WORD_TOKENIZER, WordRule
from tallymill.operators import text
from tallymill.plans.scratch import materialize, scratch_scope
from tallymill.sources.filesystem import get_completion_time
from tallymill.sources.parsing import parse_count_lines
from tallymill.sources.readers import read_counts, read_text
from tallymill.sources.writers import write_counts, write_text

log = logging.getLogger(__name__)

# Report templates. Each "word: count" entry includes its own leading newline.
REPORT_FORMAT = (
    "Word Frequencies (Top %d):%s\n\nStatistics:\nTotal words: %d\nUnique words: %d"
)
REPORT_ENTRY_FORMAT = "\n%s: %d"

# The folders that ``analyse_text`` writes under its output path.
COUNTS_FOLDER = "word_counts"
LENGTHS_FOLDER = "word_lengths"
REPORT_FOLDER = "report"


def count_words(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer: WordRule = ASCII_WORD_TOKENIZER,
) -> None:
    """Count the words in text files and write tab-separated (word, count) records."""
    write_counts(text.word_counts(read_text(spark, source), rule=tokenizer), output)


def count_lengths(spark: SparkSession, source: str, output: str) -> None:
    """Aggregate word-count files by word length and write tab-separated (length, count) records."""
    write_counts(
        text.compute_word_length_distribution(read_counts(spark, source)), output
    )


@scratch_scope()
def compact_counts(lines: DataFrame, output: str) -> int:
    """Merge partial counts and write one total per word; return the number of malformed lines."""
    # Malformed lines are counted under a null word, which no valid record can have.
    is_malformed = F.col("word_count").isNull()
    records = parse_count_lines(lines).select(
        F.when(~is_malformed, F.col("word")).alias("word"),
        F.coalesce("word_count", F.lit(1)).alias("word_count"),
    )
    totals = materialize(text.merge_counts(records))
    write_counts(totals.where(F.col("word").isNotNull()), output)
    malformed_count = sum(
        row.word_count for row in totals.where(F.col("word").isNull()).collect()
    )
    log.info("skipped %d malformed lines", malformed_count)
    return malformed_count


@scratch_scope()
def write_report(
    spark: SparkSession, source: str, output: str, k: int = text.TOP_WORDS
) -> None:
    """Summarise word-count files in one file: the top ``k`` words, and total and unique counts."""
    counts = materialize(text.merge_counts(read_counts(spark, source)))
    entry = F.format_string(REPORT_ENTRY_FORMAT, "word", "word_count").alias("entry")
    sorted_entries = F.sort_array(F.collect_list(F.struct("place", entry)))["entry"]
    entries = (
        text.get_top_words(counts, k).agg(F.array_join(sorted_entries, "")).scalar()
    )
    report = F.format_string(
        REPORT_FORMAT, F.lit(k), entries, "total_words", "unique_words"
    )
    write_text(text.compute_corpus_stats(counts).select(report.alias("line")), output)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Parse a report into one row: ``top`` (word and word_count, in rank order) and both totals."""
    lines = F.split(F.rtrim("value", F.lit("\n")), "\n")

    def parse_count(line: Column) -> Column:
        return F.substring_index(line, ": ", -1).cast("bigint")

    def parse_entry(line: Column) -> Column:
        word = F.regexp_replace(line, r": -?\d+\z", "")
        return F.struct(word.alias("word"), parse_count(line).alias("word_count"))

    template_line_count = REPORT_FORMAT.count("\n") + 1
    return spark.read.text(path, wholetext=True).select(
        F.transform(
            F.slice(lines, 2, F.size(lines) - template_line_count), parse_entry
        ).alias("top"),
        parse_count(F.element_at(lines, -2)).alias("total_words"),
        parse_count(F.element_at(lines, -1)).alias("unique_words"),
    )


def analyse_text(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer: WordRule = ASCII_WORD_TOKENIZER,
) -> list[str]:
    """Write word counts, then derive the length distribution and report from the stored counts.

    A stage is skipped if its output is complete and not older than the counts, so a rerun resumes
    where it left off. New input therefore needs a new ``output``. Returns the stages that ran.
    """
    counts_path = f"{output}/{COUNTS_FOLDER}"
    stages_run = []
    if get_completion_time(spark, counts_path) is None:
        count_words(spark, source, counts_path, tokenizer)
        stages_run.append(COUNTS_FOLDER)
    for name, run_stage in (
        (LENGTHS_FOLDER, count_lengths),
        (REPORT_FOLDER, write_report),
    ):
        completed_at = get_completion_time(spark, f"{output}/{name}")
        if (
            COUNTS_FOLDER in stages_run
            or completed_at is None
            or completed_at < get_completion_time(spark, counts_path)
        ):
            run_stage(spark, counts_path, f"{output}/{name}")
            stages_run.append(name)
    log.info("stages run: %s", ", ".join(stages_run) or "none")
    return stages_run
