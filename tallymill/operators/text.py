"""Word counts and derived statistics.

``counts`` always refers to a DataFrame of ``word, word_count``. Call ``merge_counts`` first for
functions that require one row per word.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.words import ASCII_WORD_TOKENIZER, WordRule

TOP_WORDS = 20


def tokenize(
    lines: DataFrame, column: str = "line", rule: WordRule = ASCII_WORD_TOKENIZER
) -> DataFrame:
    """Explode ``column`` into ``place`` (1-based position) and ``word``, keeping other columns."""
    words = lines.select("*", F.posexplode(rule.split(column)).alias("place", "word"))
    return words.withColumn("place", F.col("place") + 1).drop(column)


def word_counts(
    lines: DataFrame,
    column: str = "line",
    rule: WordRule = ASCII_WORD_TOKENIZER,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Count the occurrences of each word, optionally grouped by the ``by`` columns."""
    return (
        tokenize(lines, column, rule)
        .groupBy(*by, "word")
        .agg(F.count("*").alias("word_count"))
    )


def sum_counts(count_col: Column | str = "word_count") -> Column:
    """Sum signed 64-bit counts as decimals, so only the final total has to fit in 64 bits."""
    value = F.col(count_col) if isinstance(count_col, str) else count_col
    return F.sum(value.cast("decimal(20,0)")).cast("bigint")


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts into one row per word."""
    return counts.groupBy("word").agg(sum_counts().alias("word_count"))


def compute_word_length_distribution(counts: DataFrame) -> DataFrame:
    """Count occurrences (not distinct words) by word length in code points."""
    length = F.length("word").alias("word_length")
    return counts.groupBy(length).agg(sum_counts().alias("occurrences"))


def frequency_sort_order() -> list[Column]:
    """Return an ascending sort key that puts frequent words first and breaks ties by word."""
    # Bitwise NOT reverses integer order and, unlike negation, cannot overflow.
    return [F.bitwise_not("word_count").alias("rarity"), F.col("word")]


def get_top_words(counts: DataFrame, k: int = TOP_WORDS) -> DataFrame:
    """Return the ``k`` most frequent words from merged counts as ``place, word, word_count``."""
    entries = F.sort_array(
        F.collect_list(F.struct(*frequency_sort_order(), "word_count"))
    )
    return (
        counts.orderBy(*frequency_sort_order())
        .limit(k)
        .select(F.posexplode(entries).alias("index", "entry"))
        .select((F.col("index") + 1).alias("place"), "entry.word", "entry.word_count")
    )


def compute_corpus_stats(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Compute ``total_words`` and ``unique_words`` from merged counts.

    Both are 0 for empty, ungrouped input.
    """
    return counts.groupBy(*by).agg(
        F.coalesce(sum_counts(), F.lit(0)).alias("total_words"),
        F.count("*").alias("unique_words"),
    )
