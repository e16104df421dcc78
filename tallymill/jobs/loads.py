"""Load batches of raw lines into tables and quarantine malformed records.

``lines`` has the columns returned by ``read_delivery``: ``line_id, batch_no, file_name, line``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.order_versions import (
    KEPT,
    compute_adjustments,
    is_version,
    get_newer_versions,
    upsert_orders,
)
from tallymill.plans.joins import lookup_join
from tallymill.plans.scratch import materialize, scratch_scope
from tallymill.sources.parsing import (
    LOADED,
    REJECTED,
    parse_invoice_lines,
    parse_order_lines,
)
from tallymill.sources.schemas import DROPS_SCHEMA, ORDER_NAMES, ORDER_SCHEMA
from tallymill.sources.tables import list_batch_numbers
from tallymill.sources.versioned import SnapshotTable
from tallymill.sources.writers import overwrite_batch_partitions


def _write_with_quarantine(parsed: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Write valid and quarantined rows in one pass. Only quarantined rows keep their raw text."""
    is_valid = F.col("well_formed")
    rows_with_status = parsed.withColumns(
        {
            "status": F.when(is_valid, LOADED).otherwise(REJECTED),
            "line": F.when(~is_valid, F.col("line")),
        }
    )
    return overwrite_batch_partitions(
        rows_with_status.drop("well_formed"), path, lines, "status"
    )


def load_invoices(lines: DataFrame, path: str) -> DataFrame:
    """Load retail CSV lines and return the full table at ``path``.

    Typed rows are written to ``status=loaded`` and quarantined rows to ``status=rejected``. Both
    are partitioned by ``batch_no``. Reloading a batch, corrected or not, overwrites all of its
    previous rows in both.
    """
    return _write_with_quarantine(parse_invoice_lines(lines), lines, path)


def load_orders(lines: DataFrame, path: str) -> DataFrame:
    """Load JSON order lines into a nested table, partitioned as in ``load_invoices``."""
    return _write_with_quarantine(parse_order_lines(lines), lines, path)


@scratch_scope()
def write_order_adjustments(
    orders: DataFrame, lines: DataFrame, path: str
) -> DataFrame:
    """Write ledger adjustments for each order version in ``lines`` and return the full ledger.

    ``orders`` is the initial snapshot, before any batch. Version history is stored alongside the
    ledger, so batches can be processed in separate runs, in order. Rerunning a batch overwrites
    its entries.
    """
    incoming_versions = parse_order_lines(lines).where(is_version())
    incoming_versions = incoming_versions.select(
        "line_id", "order_id", "products", "batch_no"
    )
    versions = overwrite_batch_partitions(incoming_versions, f"{path}/versions", lines)
    is_new = F.col("batch_no").isin(list_batch_numbers(lines))
    affected_order_ids = versions.where(is_new).select("order_id").distinct()
    adjustments = compute_adjustments(
        orders, lookup_join(versions, affected_order_ids, ["order_id"], "left_semi")
    )
    return overwrite_batch_partitions(
        adjustments.where(is_new), f"{path}/ledger", lines
    )


class OrderStore:
    """Merge-on-read order table that supports upserts of new and corrected orders.

    A merge writes a new snapshot of only the changed orders instead of rewriting the base table.
    Changes take precedence on read and are compacted into the base table once they exceed half its
    size. An interrupted merge leaves the previous snapshot intact and is safe to rerun.
    """

    _SCHEMA = f"{ORDER_SCHEMA}, origin string, batch_no int, line_id bigint"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._orders = SnapshotTable(spark, f"{path}/orders", self._SCHEMA)
        self._changes = SnapshotTable(spark, f"{path}/changes", self._SCHEMA)
        self._set_aside = f"{path}/set_aside"

    def initialise(self, orders: DataFrame) -> None:
        """Write the initial orders. This is a no-op if a base snapshot already exists."""
        if not self._orders.steps():
            default_metadata = {
                "origin": F.lit(KEPT),
                "batch_no": F.lit(None),
                "line_id": F.lit(None),
            }
            self._orders.update(0, lambda _: orders.withColumns(default_metadata))

    @scratch_scope()
    def merge(self, lines: DataFrame) -> None:
        """Upsert the latest version of each order and quarantine invalid lines."""
        raw_text = F.when(~is_version(), F.col("line"))
        parsed = materialize(parse_order_lines(lines).withColumn("line", raw_text))
        rejected_lines = parsed.where(~is_version()).select(*lines.columns)
        overwrite_batch_partitions(rejected_lines, self._set_aside, lines)
        incoming_versions = parsed.where(is_version()).select(
            *ORDER_NAMES, "batch_no", "line_id"
        )
        existing_versions = self._orders.read().unionByName(self._changes.read())
        newer_versions = materialize(
            get_newer_versions(existing_versions, incoming_versions)
        )
        self._changes.update(
            self._changes.next_step(),
            lambda snapshot: upsert_orders(snapshot, newer_versions),
        )

        changes_bytes, base_bytes = (
            t.size_in_bytes(t.steps()[-1:]) for t in (self._changes, self._orders)
        )
        if changes_bytes > base_bytes / 2:
            self.compact()

    @scratch_scope()
    def compact(self) -> None:
        """Compact changes into the base table. An interruption at worst leaves them in both."""
        changes = self._changes.read()
        self._orders.update(
            self._orders.next_step(), lambda snapshot: upsert_orders(snapshot, changes)
        )
        self._changes.update(
            self._changes.next_step(), lambda snapshot: snapshot.limit(0)
        )

    def orders(self) -> DataFrame:
        """Return the current orders with their ``origin``: kept, updated or inserted."""
        # Read the changes first so that a compaction between the two reads cannot hide any.
        changes = self._changes.read()
        return upsert_orders(self._orders.read(), changes).select(
            *ORDER_NAMES, "origin"
        )

    def set_aside(self) -> DataFrame:
        """Return the lines quarantined during merges as malformed or missing an order id."""
        return self._spark.read.schema(DROPS_SCHEMA).parquet(self._set_aside)
