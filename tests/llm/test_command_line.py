"""End-to-end tests of every subcommand, from Parquet input to output directory."""

import pytest

from tallymill.llm.__main__ import main
from tallymill.llm.queries import BYTE_TOKENIZER
from tallymill.llm.tokenization import resolve_tokenizer_path
from tests.support import rows


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Write two synthetic rows with identical text and every column the commands read."""
    path = f"{tmp_path_factory.mktemp('command')}/table"
    id_exprs = [f"id AS {name}_id" for name in ("doc", "page", "vec", "item")]
    text_exprs = [f"'All rights reserved.' AS {name}" for name in ("text", "html")]
    other_exprs = [
        "'en' AS lang",
        "array(0.5F) AS embedding",
        "concat('http://a.org/', id) AS url",
    ]
    spark.range(2).selectExpr(*id_exprs, *text_exprs, *other_exprs).write.parquet(path)
    return path


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("search --queries {source}", "score", [1024, 1024]),
        ("languages --labelled {source}", "lang_pred", ["en", "en"]),
        ("licenses", "license", ["All-Rights-Reserved"] * 2),
        ("decontaminate --benchmark {source} --drop", "doc_id", []),
        ("urls --allow org --block A.org/1", "rule", ["a.org/1", "org/"]),
        ("deduplicate --drop", "doc_id", [0]),
        ("count --tokenizer {tokenizer} --length 3", "over_limit", [True, True]),
        ("encode --tokenizer {tokenizer} --end-id 7", "n_tokens", [5, 5]),
        ("pack --tokenizer {tokenizer} --end-id 7", "n_tokens", [10]),
    ],
)
def test_command_writes_expected_output(
    spark, tmp_path, source, command, column, expected
):
    paths = {"source": source, "tokenizer": resolve_tokenizer_path(BYTE_TOKENIZER)}
    subcommand, *options = (arg.format(**paths) for arg in command.split())
    main([subcommand, source, f"{tmp_path}/out", *options])
    result_df = spark.read.parquet(
        f"{tmp_path}/out" + "/documents" * (subcommand == "encode")
    )
    assert [value for (value,) in rows(result_df, column)] == expected


def test_archive_and_salvage_round_trip(spark, tmp_path, source):
    main(["archive", source, f"{tmp_path}/archives"])
    main(["salvage", f"{tmp_path}/archives", f"{tmp_path}/out"])
    records = rows(spark.read.parquet(f"{tmp_path}/out"), "url", "record_type")
    assert records == [("http://a.org/0", "revisit"), ("http://a.org/1", "response")]
