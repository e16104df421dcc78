"""Incremental word counts over a stream of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.words import ASCII_WORD_TOKENIZER, WordRule
from tallymill.sources.keyed import KeyedTable
from tallymill.streaming.runner import (
    CONTINUOUS,
    RunningStream,
    StreamOptions,
    start_foreach_batch,
    get_table_path,
)

COUNTS_SCHEMA = "word string, word_count bigint, line_count bigint"


def get_word_counts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the output table of the stream at ``path``, which any application can ``read``."""

    def sum_by_word(df: DataFrame) -> DataFrame:
        return df.groupBy("word").sum().toDF(*df.columns)

    return KeyedTable(spark, get_table_path(path), COUNTS_SCHEMA, ["word"], sum_by_word)


def start_word_counts(
    lines: DataFrame,
    path: str,
    options: StreamOptions = CONTINUOUS,
    tokenizer: WordRule = ASCII_WORD_TOKENIZER,
) -> RunningStream:
    """Maintain a table of each word's occurrence count and the number of lines containing it.

    The table itself is the state, so the vocabulary never has to fit in executor memory.
    """
    # Emit each line's words (for word_count), followed by its distinct words (for line_count).
    all_and_distinct_words = F.concat("words", F.array_distinct("words"))
    is_occurrence = F.col("index") < F.col("length")
    increments_df = (
        lines.select(tokenizer.split("line").alias("words"))
        .select(F.size("words").alias("length"), all_and_distinct_words.alias("words"))
        .select("length", F.posexplode_outer("words").alias("index", "word"))
        .where(F.col("word").isNotNull())
        .select(
            "word",
            is_occurrence.cast("bigint").alias("word_count"),
            (~is_occurrence).cast("bigint").alias("line_count"),
        )
    )
    counts = get_word_counts_table(lines.sparkSession, path)
    return start_foreach_batch(
        increments_df,
        lambda df, batch_id: counts.add(batch_id, df),
        counts.read,
        counts,
        path,
        options,
    )
