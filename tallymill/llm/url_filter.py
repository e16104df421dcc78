"""Rule-based URL classification, with a character n-gram fallback for unmatched URLs.

Uses only DataFrame operations, so no Python runs on the executors.
"""

import json
import math
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.llm.fingerprints import fingerprint
from tallymill.llm.shingles import ascii_lower
from tallymill.plans.joins import lookup_join
from tallymill.plans.scratch import materialize, stores_result

ALLOW, BLOCK = "allow", "block"

_RULE_SCHEMA = "verdict string, host string, path string"
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_BEGIN, _END = "\x02", "\x03"
# Base probability of a character, which the models back off to when they have no counts.
_UNIFORM_BYTE_PROBABILITY = 1 / 256


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching on the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] | DataFrame,
    order: int = 5,
    block_threshold: float = 0.5,
    holdout_modulus: int = 5,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, log_ratio, block_probability`` per ``url``.

    Large rule sets can be passed as a DataFrame with the columns of ``UrlRule``.

    The longest matching rule applies, and block rules win ties. The distinct URLs that match a
    rule also train two character n-gram models, with about one in ``holdout_modulus`` held out to
    calibrate the log-likelihood ratio into a probability. An unmatched URL is blocked if that
    probability exceeds ``block_threshold``.

    A URL that is null or lacks ``://`` gets an empty host and path and is classified by the models.
    Long URLs are not truncated. Duplicate rows and null ids are preserved, but each URL counts only
    once in training. The probability is 0 unless both classes have training examples. Other
    columns are ignored.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _URL_PARTS_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    text = ascii_lower(F.regexp_replace(F.coalesce("url", F.lit("")), r"\A\w+://", ""))
    parsed = pages.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        text.alias("text"),
    )
    rules = (
        rules
        if isinstance(rules, DataFrame)
        else _build_rule_table(pages.sparkSession, rules)
    )
    with_rules = _with_longest_match(
        parsed.withColumn("key", fingerprint("text")), rules
    ).rows

    label = F.col("label")
    is_holdout = F.pmod(F.xxhash64("key"), F.lit(holdout_modulus)) == 0
    urls = materialize(
        with_rules.groupBy("key", "text").agg(F.max("fit.verdict").alias("label"))
    )
    ratios = log_likelihood_ratios(
        urls.withColumn("label", F.when(~is_holdout, label)), order
    )
    examples = urls.where(label.isNotNull()).join(ratios.rows, "key")
    probability = _fit_calibration(examples.withColumn("held_out", is_holdout))

    predicted_verdict = F.when(probability > block_threshold, BLOCK).otherwise(ALLOW)
    return lookup_join(with_rules.drop("text"), ratios, ["key"], "left").select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", predicted_verdict).alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )


@stores_result
def log_likelihood_ratios(urls: DataFrame, order: int = 5) -> DataFrame:
    """Return ``key, log_ratio`` for each ``key, text, label`` row, training on labelled rows.

    ``log_ratio`` is the log-likelihood ratio of the block model to the allow model, averaged over
    a text's characters and end marker. Each model interpolates contexts of up to ``order - 1``
    characters with Witten-Bell smoothing, so rarely observed long contexts get less weight. The
    models are stored as tables, so their size is not limited.
    """
    padded = F.concat(F.lit(_BEGIN * (order - 1)), "text", F.lit(_END))
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{order}}}))."), 1)
    occurrences = urls.select("key", "label", F.explode(ngrams).alias("gram"))
    counts = [
        F.count_if(F.col("label") == label).alias(label) for label in (ALLOW, BLOCK)
    ]
    ngram_counts = materialize(occurrences.groupBy("gram").agg(*counts))

    suffix_array = F.array(
        *(F.right("gram", F.lit(length)) for length in range(1, order + 1))
    )
    suffixes = ngram_counts.select(
        "*", F.posexplode(suffix_array).alias("depth", "suffix")
    )
    levels = lookup_join(
        suffixes.drop(ALLOW, BLOCK), _smoothing_steps(suffixes), ["suffix"]
    )
    steps = F.sort_array(F.collect_list(F.struct("depth", ALLOW, BLOCK))).alias("steps")

    def likelihood(label: str) -> Column:
        def interpolate(lower_order_prob: Column, step: Column) -> Column:
            return step[label]["seen"] + step[label]["escape"] * lower_order_prob

        return F.aggregate("steps", F.lit(_UNIFORM_BYTE_PROBABILITY), interpolate)

    ratio = F.log(likelihood(BLOCK) / likelihood(ALLOW)).alias("ratio")
    ngram_ratios = levels.groupBy("gram").agg(steps).select("gram", ratio)
    scored = lookup_join(occurrences.drop("label"), ngram_ratios, ["gram"])
    # Sum in fixed point (units of 1e-9) so the result does not depend on row order.
    mean = F.sum(F.round(F.col("ratio") * 1e9).cast("long")) / F.count("*") / 1e9
    return scored.groupBy("key").agg(mean.alias("log_ratio"))


def _smoothing_steps(suffixes: DataFrame) -> DataFrame:
    """Compute the discounted probability and backoff weight for each ``suffix`` and model."""
    counts = suffixes.groupBy("suffix").agg(
        *(F.sum(label).alias(label) for label in (ALLOW, BLOCK))
    )
    # Each window partition has at most one row per character in the alphabet.
    context_window = Window.partitionBy(F.left("suffix", F.length("suffix") - 1))

    def build_step(label: str) -> Column:
        distinct_chars = F.count_if(F.col(label) > 0).over(context_window)
        denominator = F.sum(label).over(context_window) + distinct_chars
        discounted_prob = F.coalesce(
            F.try_divide(label, denominator), F.lit(0.0)
        ).alias("seen")
        backoff = F.coalesce(
            F.try_divide(distinct_chars, denominator), F.lit(1.0)
        ).alias("escape")
        return F.struct(discounted_prob, backoff).alias(label)

    return counts.select("suffix", build_step(ALLOW), build_step(BLOCK))


def _build_rule_table(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    rules_json = F.lit(json.dumps([rule._asdict() for rule in rules]))
    return spark.tvf.inline(F.from_json(rules_json, f"array<struct<{_RULE_SCHEMA}>>"))


@stores_result
def _with_longest_match(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``fit``, the longest ``rule`` matching ``host`` and ``path``, with its ``verdict``.

    Parent-domain rules are looked up once per distinct host, then joined back to its URLs.
    """
    host_labels = F.split("host", r"\.")
    is_valid = F.col("verdict").isin(ALLOW, BLOCK)
    max_depth, all_valid = rules.agg(
        F.max(F.size(host_labels)), F.every(is_valid)
    ).first()
    if all_valid is False:
        raise ValueError(f"the verdict of a rule must be {ALLOW} or {BLOCK}")

    name = F.concat("host", "path")
    rule = F.struct(
        F.length(name).alias("length"), "verdict", name.alias("rule"), "path"
    )
    domain_rules = rules.groupBy(F.col("host").alias("domain")).agg(
        F.collect_set(rule).alias("own")
    )
    depths = F.sequence(F.lit(1), F.least(F.size(host_labels), F.lit(max_depth or 1)))
    domains = F.transform(
        depths, lambda n: F.array_join(F.slice(host_labels, -n, n), ".")
    )
    parent_domains = (
        urls.select("host").distinct().withColumn("domain", F.explode(domains))
    )
    host_rules = (
        lookup_join(parent_domains, domain_rules, ["domain"], costly_facts=True)
        .groupBy("host")
        .agg(F.flatten(F.collect_list("own")).alias("rules"))
    )
    matching_rules = F.filter("rules", lambda r: F.col("path").startswith(r["path"]))
    with_rules = lookup_join(urls, host_rules, ["host"], "left")
    return with_rules.withColumn("fit", F.array_max(matching_rules)).drop("rules")


def _fit_calibration(examples: DataFrame) -> Column:
    """Fit an expression that maps ``log_ratio`` to a calibrated block probability.

    The held-out ratios of the two classes are modelled as Gaussians with a pooled variance, which
    makes the log odds linear. If there is too little held-out data to separate the classes, the
    raw ratio is used as the log odds.
    """
    holdout_ratio = F.when(F.col("held_out"), F.col("log_ratio"))
    summary = examples.groupBy("label").agg(
        F.count("*").alias("total"),
        F.count(holdout_ratio).alias("n"),
        F.avg(holdout_ratio).alias("mean"),
        F.var_pop(holdout_ratio).alias("variance"),
    )
    class_stats = {row.label: row for row in summary.collect() if row.total > row.n}
    if len(class_stats) < 2:
        return F.lit(0.0)

    allowed = class_stats[ALLOW]
    blocked = class_stats[BLOCK]
    log_odds = F.col("log_ratio")
    if min(allowed.n, blocked.n) > 1 and blocked.mean > allowed.mean:
        scatter = sum(stats.n * stats.variance for stats in class_stats.values())
        slope = (blocked.mean - allowed.mean) / max(
            scatter / (allowed.n + blocked.n - 2), 1e-9
        )
        midpoint = (allowed.mean + blocked.mean) / 2
        log_odds = slope * (log_odds - midpoint) + math.log(
            blocked.total / allowed.total
        )
    return F.round(1 / (1 + F.exp(-log_odds)), 9)
