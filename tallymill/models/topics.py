"""Topic modelling by non-negative matrix factorisation (NMF) of per-file TF-IDF weights."""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.words import ASCII_WORD_TOKENIZER, WordRule
from tallymill.operators.text import word_counts
from tallymill.plans import ordered
from tallymill.plans.joins import lookup_join
from tallymill.plans.kernels import solve_nonnegative
from tallymill.plans.scratch import ScratchTable, materialize, stores_result


def fit_topics(
    lines: DataFrame,
    topics: int = 10,
    leading_words: int = 10,
    tokenizer: WordRule = ASCII_WORD_TOKENIZER,
    tolerance: float = 0.005,
    max_iter: int = 30,
) -> DataFrame:
    """Return one row per file and topic with its ``share`` of the file and ``leading_words``.

    All words are used, weighted by smoothed inverse document frequency to down-weight those common
    to all files. Fitting stops when the relative gain in explained sum of squares falls below
    ``tolerance``. The topic count is capped at the number of files with words, and empty topics are
    dropped. A file with no words gets equal shares, and a corpus with no words returns no rows.
    """
    files = materialize(lines.select("file_name").distinct())
    counts = materialize(word_counts(lines, rule=tokenizer, by=("file_name",)))
    nonempty_files = ScratchTable(counts.select("file_name").distinct())
    if not (rank := min(topics, nonempty_files.extent().rows)):
        return _compute_topic_shares(files.limit(0), F.lit([0.0]), F.lit([""]))

    tf_idf = _compute_tf_idf(counts, nonempty_files.extent().rows).rows
    file_factors = _init_topic_factors(nonempty_files, rank)
    explained = 0.0
    file_gram = _gram_matrix(file_factors, rank)
    for _ in range(max_iter):
        word_factors = _solve_factors(tf_idf, "word", file_factors, file_gram)
        word_gram = _gram_matrix(word_factors, rank)
        file_factors = _solve_factors(tf_idf, "file_name", word_factors, word_gram)
        file_gram = _gram_matrix(file_factors, rank)
        prev_explained = explained
        explained = (file_gram * word_gram).sum()
        if explained - prev_explained < tolerance * explained:
            break

    weights = word_factors.rows.select(
        "word", F.posexplode("features").alias("topic", "weight")
    )
    weights = weights.where(F.col("weight") > 0)
    topic_totals = dict(sorted(weights.groupBy("topic").sum("weight").collect()))
    topic_window = Window.partitionBy("topic").orderBy(F.desc("weight"), "word")
    top_words = sorted(
        weights.select(
            "topic", F.row_number().over(topic_window).alias("place"), "word"
        )
        .where(F.col("place") <= leading_words)
        .collect()
    )
    labels = [
        " ".join(row.word for row in top_words if row.topic == topic)
        for topic in topic_totals
    ]
    # A topic's contribution to a file is the file's factor times the topic's total word weight.
    contributions = F.array(
        *(F.col("features")[topic] * total for topic, total in topic_totals.items())
    )
    return _compute_topic_shares(
        files.join(file_factors.rows, "file_name", "left"), contributions, F.lit(labels)
    )


@stores_result
def _compute_tf_idf(counts: DataFrame, file_count: int) -> DataFrame:
    """Return log-scaled TF-IDF as ``file_name, word, weight``, L2-normalised per file."""
    idf = counts.groupBy("word").agg(
        F.log((file_count + 1) / F.count("*")).alias("idf")
    )
    raw_weight = F.log1p("word_count") * F.col("idf")
    tf_idf = lookup_join(counts, idf, ["word"]).withColumn("raw", raw_weight)
    norms = tf_idf.groupBy("file_name").agg(
        F.sqrt(F.sum(F.pow("raw", 2))).alias("length")
    )
    with_norms = lookup_join(tf_idf, norms, ["file_name"], costly_facts=True)
    return with_norms.select(
        "file_name", "word", (F.col("raw") / F.col("length")).alias("weight")
    )


@stores_result
def _init_topic_factors(files: ScratchTable, rank: int) -> DataFrame:
    """Initialise one-hot factors by assigning files to topics round-robin in hash order."""
    hash_order = [F.xxhash64("file_name"), "file_name"]
    numbered = ordered.ordered_scan(files, [], hash_order, nth=ordered.row_number())
    features = F.array(
        *((F.col("nth") % rank == topic).cast("double") for topic in range(rank))
    )
    return numbered.select("file_name", features.alias("features"))


def _gram_matrix(factors: ScratchTable, rank: int) -> np.ndarray:
    """Return the pairwise inner products of the factor matrix's topic columns."""
    sums = F.array(
        *(F.sum(F.col("col") * F.col("features")[topic]) for topic in range(rank))
    )
    gram_rows = (
        factors.rows.select("features", F.posexplode("features"))
        .groupBy("pos")
        .agg(sums)
    )
    return np.array([row for _, row in sorted(gram_rows.collect())])


@stores_result
def _solve_factors(
    cells: DataFrame, key: str, other: ScratchTable, gram: np.ndarray
) -> DataFrame:
    """Fit non-negative factors per ``key`` to ``cells``, holding the ``other`` factors fixed.

    Spark partially aggregates each key's equations map-side, so large files and frequent words do
    not overload a task.
    """
    sums = [
        F.sum(F.col("weight") * F.col("features")[topic]) for topic in range(len(gram))
    ]
    joined = lookup_join(cells, other, other.rows.columns[:1])
    targets = joined.groupBy(key).agg(F.array(*sums).alias("features"))
    return targets.mapInArrow(partial(solve_nonnegative, gram=gram), targets.schema)


def _compute_topic_shares(
    files: DataFrame, contributions: Column, labels: Column
) -> DataFrame:
    total = F.aggregate(contributions, F.lit(0.0), lambda acc, x: acc + x)
    share = F.coalesce(F.try_divide("amount", "total"), 1 / F.size(labels))
    per_topic = F.posexplode(contributions).alias("topic", "amount")
    return files.select("file_name", total.alias("total"), per_topic).select(
        "file_name",
        "topic",
        share.alias("share"),
        F.get(labels, "topic").alias("leading_words"),
    )
