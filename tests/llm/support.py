"""Helpers that build small tables for the training-data tests. All text is synthetic."""

import functools
import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymill.llm.shingles import WORD_PATTERN
from tallymill.llm.tokenization import resolve_tokenizer_path

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "fingerprint",
        "Fingerprint_",
        "class",
        "node",
        "size",
        "shard",
        "position",
        "row",
        "key",
    ),
    *(
        "n_tokens",
        "score",
        "verdict",
        "matches",
        "words",
        "window",
        "payload",
        "host",
        "a.b",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!",
    "One",
    "It's 12:30 -- we'll see.  Two spaces,\ttab \n and\r\nbreaks. ",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|ENDOFTEXT|>",
    "no\u00a0 break\u2003 space\u3000\nhere\x1c \x85 end\0",
    "Größe e\u0301té İ ΟΔΟΣ 中文。文字 \U0001f600\U0001f600",
    "x" * 5000,
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' own."""
    return with_conflicting_columns(spark.createDataFrame(list(rows), schema))


def make_edge_case_documents() -> list[tuple]:
    """Build documents with null, empty and very long texts, null and duplicate IDs, and a duplicate row."""
    docs = list(enumerate([*EDGE_CASE_TEXTS, prose(Random(0), 30_000)], -3))
    return [
        *docs,
        (None, "No id."),
        (2, "Same id."),
        (2**60, "Twice."),
        (2**60, "Twice."),
    ]


def sort_by_id(docs: list[tuple]) -> list[tuple]:
    return sorted(docs, key=lambda doc: [(value is not None, value) for value in doc])


def prose(
    rng: Random, num_words: int, syllables: str = "ta re mi so la ne ku po di fa"
) -> str:
    """Generate random sentences of synthetic words."""
    syllable_pool = syllables.split()
    random_words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 9 + ["."]) for word in random_words)


def words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


_load_tokenizer = functools.cache(Tokenizer.from_file)


def get_reference_token_ids(tokenizer_name: str, text: str | None) -> list[int]:
    """Return the token IDs that the ``tokenizers`` library produces for the full text."""
    return (
        _load_tokenizer(resolve_tokenizer_path(tokenizer_name))
        .encode(text or "", add_special_tokens=False)
        .ids
    )
