"""Vocabulary analysis: per-file statistics, top words per group, rank coverage and bigrams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.words import (
    ASCII_WORD_TOKENIZER,
    UNICODE_WORD_TOKENIZER,
    WordRule,
)
from tallymill.operators.text import (
    TOP_WORDS,
    frequency_sort_order,
    compute_corpus_stats,
    word_counts,
)
from tallymill.plans import ordered
from tallymill.plans.evaluation import with_column_once
from tallymill.plans.joins import lookup_join
from tallymill.plans.scratch import materialize


def compute_file_word_stats(
    lines: DataFrame, rule: WordRule = ASCII_WORD_TOKENIZER
) -> DataFrame:
    """Compute each file's line, word and distinct word counts, mean word length and top word.

    ``own_words`` is the number of distinct words that appear in no other file.
    """
    counts = materialize(word_counts(lines, rule=rule, by=("file_name",)))
    totals = counts.groupBy("file_name").agg(
        F.sum("word_count").alias("total_words"),
        F.count("*").alias("unique_words"),
        F.sum(F.length("word") * F.col("word_count")).alias("letters"),
        F.min(F.struct(*frequency_sort_order()))["word"].alias("top_word"),
    )
    exclusive_counts = (
        counts.groupBy("word")
        .agg(F.count("*").alias("files"), F.min("file_name").alias("file_name"))
        .where(F.col("files") == 1)
        .groupBy("file_name")
        .agg(F.count("*").alias("own_words"))
    )
    return (
        lines.groupBy("file_name")
        .agg(F.count("*").alias("line_count"))
        .join(totals, "file_name", "left")
        .join(exclusive_counts, "file_name", "left")
        .select(
            "file_name",
            "line_count",
            "total_words",
            "unique_words",
            "own_words",
            (F.col("letters") / F.col("total_words")).alias("avg_word_length"),
            "top_word",
        )
        .fillna(0, ["total_words", "unique_words", "own_words"])
    )


def get_top_words_by_group(
    texts: DataFrame,
    group_col: str,
    text_col: str,
    k: int = TOP_WORDS,
    rule: WordRule = UNICODE_WORD_TOKENIZER,
) -> DataFrame:
    """Return the ``k`` most frequent words per group, with group totals. Null keys form a group.

    Spark applies the rank limit before the shuffle, so no task sees a group's whole vocabulary.
    """
    counts = materialize(word_counts(texts, text_col, rule, by=(group_col,)))
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(*frequency_sort_order())
    )
    top_words = counts.withColumn("place", rank).where(F.col("place") <= k)
    totals = compute_corpus_stats(counts, by=(group_col,)).withColumnRenamed(
        group_col, "totals_of"
    )
    return top_words.join(
        totals, F.col(group_col).eqNullSafe(F.col("totals_of"))
    ).select(group_col, "place", "word", "word_count", "total_words", "unique_words")


def compute_word_rank_coverage(counts: DataFrame) -> DataFrame:
    """Rank all words by frequency and compute the cumulative fraction of the text covered."""
    ranked = ordered.ordered_scan(
        counts,
        by=[],
        order=frequency_sort_order(),
        place=ordered.row_number(),
        cumulative_count=ordered.running_sum("word_count"),
        total=ordered.group_sum("word_count"),
    )
    return ranked.withColumn(
        "coverage", F.col("cumulative_count") / F.col("total")
    ).drop("total")


def count_bigrams(
    lines: DataFrame, min_count: int = 2, rule: WordRule = ASCII_WORD_TOKENIZER
) -> DataFrame:
    """Count bigrams, including those that span line boundaries within a file.

    Extracting bigrams within a line needs no shuffle. Only the first and last word of each line
    are sorted, to find cross-line bigrams. ``follow_share`` is a bigram's count divided by the
    total count of bigrams with the same first word.
    """
    words = F.col("words")
    tokenized = with_column_once(lines, "words", rule.split("line")).where(
        F.size(words) > 0
    )
    num_bigrams = F.size(words) - 1
    within_line_bigrams = tokenized.select(
        F.inline(
            F.arrays_zip(F.slice(words, 1, num_bigrams), F.slice(words, 2, num_bigrams))
        )
    ).toDF("first_word", "second_word")

    boundary_words = tokenized.select(
        "file_name",
        "line_id",
        F.element_at(words, 1).alias("second_word"),
        F.element_at(words, -1).alias("closing_word"),
    )
    cross_line_bigrams = ordered.ordered_scan(
        boundary_words,
        by=["file_name"],
        order=["line_id"],
        first_word=ordered.lag_value("closing_word"),
    ).where(F.col("first_word").isNotNull())

    bigram_counts = materialize(
        within_line_bigrams.unionByName(
            cross_line_bigrams.select(*within_line_bigrams.columns)
        )
        .groupBy("first_word", "second_word")
        .agg(F.count("*").alias("pair_count"))
    )
    totals = (
        bigram_counts.groupBy("first_word")
        .agg(F.sum("pair_count").alias("followed"), F.max("pair_count").alias("most"))
        .where(F.col("most") >= min_count)
    )
    frequent_bigrams = bigram_counts.where(F.col("pair_count") >= min_count)
    return lookup_join(frequent_bigrams, totals, ["first_word"]).select(
        *bigram_counts.columns,
        (F.col("pair_count") / F.col("followed")).alias("follow_share")
    )
