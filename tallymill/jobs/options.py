"""Read and write options for file-based jobs."""

from dataclasses import dataclass

from tallymill.functions.times import INVOICE_TIME_FORMAT


@dataclass(frozen=True)
class FileOptions:
    """I/O options shared by the retail and order jobs.

    ``infer_schema`` infers the input schema at the cost of an extra pass over the data.
    ``single_file`` writes one part file using a single task. ``multi_line`` and ``time_format``
    apply to retail CSV input: they allow quoted line breaks and set the ``InvoiceDate`` format.
    ``compression`` is the codec for output part files, such as ``gzip`` or ``lz4``.
    """

    infer_schema: bool = False
    single_file: bool = False
    multi_line: bool = False
    time_format: str = INVOICE_TIME_FORMAT
    compression: str | None = None


DEFAULT_FILE_OPTIONS = FileOptions()
