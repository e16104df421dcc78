"""Content hashes for joining results back to their rows, even when ids are duplicated or null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fingerprint(text: Column | str) -> Column:
    """Return the first 128 bits of a text's SHA-256 digest, or null for null input."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
