"""Group CSV files by their header columns.

Spark applies a single header to all files. Reading the headers on the driver costs one small
request per file, like Spark's own file listing, whereas using the executors would scan all data.
"""

import csv
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tallymill.sources.filesystem import read_first_nonblank_line

_MAX_CONCURRENT_REQUESTS = 32


def group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the file URIs at a path by their column names, skipping blank files."""
    uris = sorted(spark.read.text(path).inputFiles())
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        headers = list(pool.map(lambda uri: read_first_nonblank_line(spark, uri), uris))
    uris_by_header = defaultdict(list)
    for uri, header in zip(uris, headers):
        if header:
            uris_by_header[tuple(next(csv.reader([header])))].append(uri)
    return uris_by_header


def is_from_files(uris: list[str]) -> Column:
    """Return a predicate for rows from these URIs. Spark skips other files without opening them."""
    uri_variants = {
        variant for uri in uris for variant in (uri, uri.replace(":///", ":/", 1))
    }
    return F.col("_metadata.file_path").isin(sorted(uri_variants))


def as_path(uri: str) -> str:
    """Decode a URI and escape glob characters so Spark reads it as a literal file path."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(uri))
