"""The command line of the training-data operators: Parquet tables in, a new folder out."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import warc
from tallymill.llm.decontamination import contamination, drop_contaminated
from tallymill.llm.language_id import (
    drop_unidentified,
    fit_dictionaries,
    identify_languages,
)
from tallymill.llm.license_templates import STANDARD_TEMPLATES
from tallymill.llm.licenses import read_templates, scan_licenses
from tallymill.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallymill.llm.packing import Packing, pack_documents
from tallymill.llm.token_counts import count_tokens
from tallymill.llm.token_files import write_token_files
from tallymill.llm.top_k import quantize, top_k_search
from tallymill.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tallymill.session import build_session


def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """For each query embedding, list those with the highest inner product."""
    queries, corpus = (
        quantize(spark.read.parquet(path)) for path in (args.queries, args.source)
    )
    return top_k_search(queries, corpus, args.k)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages as WARC archives."""
    warc.write_archives(spark.read.parquet(args.source), args.output)


def salvage(spark: SparkSession, args: Namespace) -> None:
    """Recover the records of WARC archives, and show the first damaged gaps."""
    warc.salvage_archives(spark, args.source, args.output).show(truncate=False)


def languages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Identify each document's language."""
    transform = drop_unidentified if args.drop else identify_languages
    dictionaries = fit_dictionaries(spark.read.parquet(args.labelled))
    return transform(spark.read.parquet(args.source), dictionaries)


def licenses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the licences that each document states."""
    custom_templates = read_templates(spark, args.templates) if args.templates else []
    return scan_licenses(
        spark.read.parquet(args.source), [*STANDARD_TEMPLATES, *custom_templates]
    )


def decontaminate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find benchmark passages in documents."""
    transform = drop_contaminated if args.drop else contamination
    return transform(
        spark.read.parquet(args.source), spark.read.parquet(args.benchmark)
    )


def urls(spark: SparkSession, args: Namespace) -> DataFrame:
    """Allow or block each page's URL."""
    rule_parts = [
        (action, *rule.partition("/"))
        for action in (ALLOW, BLOCK)
        for rule in vars(args)[action]
    ]
    rules = [
        UrlRule(action, host.lower(), f"/{path}")
        for action, host, _, path in rule_parts
    ]
    return classify_urls(spark.read.parquet(args.source), rules)


def deduplicate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Group exact and near copies."""
    transform = drop_near_duplicates if args.drop else near_duplicate_classes
    return transform(spark.read.parquet(args.source), Similarity(args.threshold))


def count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count each document's tokens."""
    return count_tokens(spark.read.parquet(args.source), args.tokenizer, args.length)


def encode(spark: SparkSession, args: Namespace) -> None:
    """Write documents as Parquet files of token ids."""
    write_token_files(
        spark.read.parquet(args.source), args.output, args.tokenizer, args.end_id
    )


def pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pack documents into training sequences."""
    config = Packing(args.length, args.end_id)
    return pack_documents(spark.read.parquet(args.source), args.tokenizer, config)


_OPTIONS = {
    "--queries": {"help": "table of vec_id, embedding", "required": True},
    "--k": {"help": "results per query", "type": int, "default": 20},
    "--labelled": {"help": "table of text, lang to learn from", "required": True},
    "--templates": {"help": "folder of further licence texts, as NAME.txt"},
    "--benchmark": {"help": "table of item_id, text", "required": True},
    "--drop": {
        "help": "write the documents that pass, not a report",
        "action": "store_true",
    },
    "--allow": {"help": "rules such as example.org/docs/", "nargs": "+", "default": []},
    "--block": {"help": "rules such as example.org/ads/", "nargs": "+", "default": []},
    "--threshold": {
        "help": "least similarity",
        "type": float,
        "default": Similarity.threshold,
    },
    "--tokenizer": {"help": "JSON file of the tokenizers library", "required": True},
    "--end-id": {
        "help": "id that follows every document",
        "type": int,
        "required": True,
    },
    "--length": {"help": "tokens per sequence", "type": int, "default": Packing.length},
}
_COMMANDS: dict[Callable[[SparkSession, Namespace], DataFrame | None], list[str]] = {
    search: ["--queries", "--k"],
    archive: [],
    salvage: [],
    languages: ["--labelled", "--drop"],
    licenses: ["--templates"],
    decontaminate: ["--benchmark", "--drop"],
    urls: ["--allow", "--block"],
    deduplicate: ["--threshold", "--drop"],
    count: ["--tokenizer", "--length"],
    encode: ["--tokenizer", "--end-id"],
    pack: ["--tokenizer", "--end-id", "--length"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="python -m tallymill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("source", help="input file, folder or glob")
        subparser.add_argument("output", help="folder to create")
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(run=handler)

    args = parser.parse_args(argv)
    result = args.run(build_session(f"tallymill {args.run.__name__}"), args)
    if result is not None:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
