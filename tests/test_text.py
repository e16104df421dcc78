"""End-to-end tests for the text processing jobs."""

import pytest

from tallymill.cli import main
from tallymill.jobs import text as jobs
from tallymill.jobs.refresh import WordTotals
from tallymill.operators.vocabulary import count_bigrams
from tallymill.session import overridden
from tallymill.sources.keyed import KeyedTable
from tallymill.sources.readers import read_counts, read_text, stream_text
from tallymill.sources.writers import write_counts
from tallymill.streaming.runner import UNTIL_DONE
from tallymill.streaming.words import start_word_counts
from tests.support import (
    assert_rows,
    delete_last_commit,
    output_lines,
    rows,
    write_lines,
)

INPUT_LINES = [
    "The cat is a Cat; the DOG isn't.",
    "",
    "An a IS are the",
    "café 42 dog_cat",
]
EXPECTED_COUNTS = ["42\t1", "caf\t1", "cat\t3", "dog\t2", "isn\t1", "t\t1"]
EXPECTED_REPORT = [
    "Word Frequencies (Top 20):",
    "cat: 3",
    "dog: 2",
    "42: 1",
    "caf: 1",
    "isn: 1",
    "t: 1",
]
EXPECTED_REPORT += ["", "Statistics:", "Total words: 9", "Unique words: 6"]

# Synthetic partial counts, four of them deliberately malformed.
PARTIAL_COUNT_LINES = [
    "cat\t2",
    "cat\t 3 ",
    "",
    "notab",
    "dog\tx",
    "dog\t1\t2",
    "dog\t-1",
    "\t4",
    '"a \t+1',
]


@pytest.fixture
def prose(tmp_path):
    return write_lines(tmp_path / "in" / "prose.txt", INPUT_LINES)


def test_count_length_and_report_jobs_run_in_sequence(spark, tmp_path, prose):
    for _ in range(2):
        main(["word-count", prose, f"{tmp_path}/counts"])
    main(["word-lengths", f"{tmp_path}/counts/part-*", f"{tmp_path}/lengths"])
    main(["word-report", f"{tmp_path}/counts", f"{tmp_path}/report"])
    assert sorted(output_lines(tmp_path / "counts")) == EXPECTED_COUNTS
    assert sorted(output_lines(tmp_path / "lengths")) == ["1\t1", "2\t1", "3\t7"]
    assert output_lines(tmp_path / "report") == EXPECTED_REPORT


def test_rejects_output_path_containing_input(spark, tmp_path, prose):
    with pytest.raises(SystemExit, match="would replace the input"):
        main(["word-count", prose, f"{tmp_path}/in/"])
    main(["word-count", prose, f"{tmp_path}/i"])


def test_custom_word_pattern_and_stop_words(spark, tmp_path, prose):
    options = ["--word-pattern", "[a-z]{3}", "--stop-words", "cat"]
    main(["word-count", prose, f"{tmp_path}/out", *options])
    counts = sorted(output_lines(tmp_path / "out"))
    assert counts == ["are\t1", "caf\t1", "dog\t2", "isn\t1", "the\t3"]


def test_text_without_words_reports_zero(spark, tmp_path):
    main(
        [
            "text-analysis",
            write_lines(tmp_path / "in.txt", ["the", ""]),
            f"{tmp_path}/out",
        ]
    )
    assert output_lines(tmp_path / "out/report")[-2:] == [
        "Total words: 0",
        "Unique words: 0",
    ]
    assert rows(jobs.read_report(spark, f"{tmp_path}/out/report")) == [((), 0, 0)]


def test_restart_runs_only_incomplete_stages(spark, tmp_path, prose):
    output_dir = tmp_path / "out"
    all_stages = ["word_counts", "word_lengths", "report"]
    assert jobs.analyse_text(spark, prose, str(output_dir)) == all_stages
    assert jobs.analyse_text(spark, prose, str(output_dir)) == []
    (output_dir / "word_lengths/_SUCCESS").unlink()
    assert jobs.analyse_text(spark, prose, str(output_dir)) == ["word_lengths"]
    (output_dir / "word_counts/_SUCCESS").unlink()
    assert jobs.analyse_text(spark, prose, str(output_dir)) == all_stages
    assert output_lines(output_dir / "report") == EXPECTED_REPORT


def test_merging_reports_skipped_lines_and_is_idempotent(spark, tmp_path, capsys):
    main(
        [
            "merge-counts",
            write_lines(tmp_path / "in.tsv", PARTIAL_COUNT_LINES),
            f"{tmp_path}/once",
        ]
    )
    main(["merge-counts", f"{tmp_path}/once", f"{tmp_path}/twice"])
    assert capsys.readouterr().out.splitlines() == [
        "Skipped lines: 4",
        "Skipped lines: 0",
    ]
    for folder in ("once", "twice"):
        assert sorted(output_lines(tmp_path / folder)) == [
            "\t4",
            '"a \t1',
            "cat\t5",
            "dog\t-1",
        ]


def test_counts_round_trip_preserves_leading_bom_in_words(spark, tmp_path):
    counts_df = spark.createDataFrame(
        [(f"\ufeff{n}", n) for n in range(9)], "word string, n bigint"
    )
    write_counts(counts_df.repartition(3), str(tmp_path))
    assert_rows(read_counts(spark, str(tmp_path)), counts_df)


def test_bigrams_span_lines_and_splits_but_not_files(spark, tmp_path):
    write_lines(tmp_path / "in/long.txt", ["red", "the", "", "green, blue"] * 50)
    write_lines(tmp_path / "in/short.txt", ["red red"])
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 100}):
        bigrams_df = count_bigrams(read_text(spark, f"{tmp_path}/in"))
    expected = [
        ("red", "green", 50, 50 / 51),
        ("green", "blue", 50, 1.0),
        ("blue", "red", 49, 1.0),
    ]
    assert_rows(bigrams_df, expected)


def test_refresh_counts_each_file_exactly_once_after_failed_commit(
    spark, tmp_path, monkeypatch
):
    initial_counts_path = write_lines(tmp_path / "old.tsv", ["cat\t5", "Cat\t1"])
    command = [
        "refresh-words",
        f"{tmp_path}/in",
        f"{tmp_path}/totals",
        "--initial",
        initial_counts_path,
    ]
    totals = WordTotals(spark, f"{tmp_path}/totals")
    write_lines(tmp_path / "in/first.txt", ["cat dog"])
    main(command)
    expected_after_first = [("Cat", 1, 0, 1), ("cat", 5, 1, 6), ("dog", None, 1, 1)]
    assert rows(totals.read()) == expected_after_first

    write_lines(tmp_path / "in/second.txt", ["dog dog"])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "_commit", lambda *_, **__: 1 / 0)
        main(command)
    assert rows(totals.read()) == expected_after_first

    for _ in range(2):
        main(command)
        assert rows(totals.read()) == [
            ("Cat", 1, 0, 1),
            ("cat", 6, 0, 6),
            ("dog", 1, 2, 3),
        ]


def test_refresh_writes_only_recently_updated_words(spark, tmp_path):
    totals = WordTotals(spark, str(tmp_path))
    totals.initialise(
        spark.range(5000).selectExpr("concat('w', id) AS word", "id AS word_count")
    )
    for step in range(1, 7):
        lines = [(f"{step}.txt", f"w7 new{step}")]
        assert totals.refresh(
            spark.createDataFrame(lines, "file_name string, line string")
        )
        assert (
            spark.read.parquet(f"{tmp_path}/totals/step={step}/rows").count()
            <= 1 + step
        )
    actual = rows(totals.read().where("word IN ('new5', 'new6', 'w7', 'w8')"))
    assert actual == [
        ("new5", 1, 0, 1),
        ("new6", None, 1, 1),
        ("w7", 12, 1, 13),
        ("w8", 8, 0, 8),
    ]


def test_stream_resumes_without_skipping_or_double_counting_files(spark, tmp_path):
    input_dir = f"{tmp_path}/in"
    output_dir = f"{tmp_path}/out"
    write_lines(tmp_path / "in/first.txt", ["cat cat dog", "cat"])
    main(["word-stream", input_dir, output_dir, "--until-done"])
    delete_last_commit(output_dir)
    write_lines(tmp_path / "in/second.txt", ["dog eel"])
    counts_df = start_word_counts(
        stream_text(spark, input_dir), output_dir, UNTIL_DONE
    ).result()
    assert rows(counts_df) == [("cat", 3, 2), ("dog", 2, 2), ("eel", 1, 1)]
