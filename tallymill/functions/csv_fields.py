"""Strict splitting of CSV lines.

``from_csv`` silently repairs malformed input, such as an unclosed quote. Loads that quarantine bad
records need to detect these errors, so lines are validated against a regex instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+'


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a CSV line into unquoted fields; null on a wrong field count or an unclosed quote."""
    is_well_formed = line.rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    # Fast path: most lines have no quotes, and a plain comma split is several times faster.
    comma_count = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    plain_fields = F.when(comma_count == num_fields - 1, F.split(line, ","))
    return F.when(~line.contains('"'), plain_fields).when(
        is_well_formed, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, f'^"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)
