"""Word tokenization."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns (matched after lower-casing) and stop words excluded from counts.
ASCII_WORD_PATTERN = "[a-z0-9]+"
UNICODE_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}]+"
STOP_WORDS = ("the", "a", "an", "is", "are")


@dataclass(frozen=True)
class WordRule:
    """Regex word tokenizer. Characters not matched by the pattern act as delimiters."""

    pattern: str = ASCII_WORD_PATTERN
    stop_words: tuple[str, ...] = STOP_WORDS

    def split(self, text: Column | str) -> Column:
        """Return an array of lower-cased words without stop words, keeping order and duplicates."""
        words = F.regexp_extract_all(F.lower(text), F.lit(self.pattern), 0)
        for stop_word in self.stop_words:
            words = F.array_remove(words, stop_word)
        return words


ASCII_WORD_TOKENIZER = WordRule()
UNICODE_WORD_TOKENIZER = WordRule(UNICODE_WORD_PATTERN)


def is_blank(line: Column) -> Column:
    """Check if a line is empty or contains only whitespace."""
    return ~line.rlike(r"\S")
