"""Persisted aggregates that are updated incrementally, without reprocessing earlier input.

A refresh first records its input and then updates the aggregate. Tracking records are valid only up
to the aggregate's last committed step, so an interrupted refresh has no visible effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.money import CENTS_TYPE, average_in_cents
from tallymill.functions.words import ASCII_WORD_TOKENIZER, WordRule
from tallymill.operators.sales import clean_sales
from tallymill.operators.text import merge_counts, sum_counts, word_counts
from tallymill.plans.joins import lookup_join
from tallymill.plans.scratch import ScratchTable, scratch_scope
from tallymill.sources.keyed import KeyedTable
from tallymill.sources.tables import list_batch_numbers
from tallymill.sources.versioned import LogTable


class WordTotals:
    """Incremental word counts. Each text file is counted once, even if it is resubmitted.

    A refresh writes only the words that occur in its new files.
    """

    _SCHEMA = "word string, word_count bigint, first_step int, last_step int, last_added bigint"
    # Sentinel step for the initial counts, so that they are never reported as added by a refresh.
    _BEFORE_ALL = -1

    def __init__(
        self, spark: SparkSession, path: str, rule: WordRule = ASCII_WORD_TOKENIZER
    ):
        self._rule = rule
        self._totals = KeyedTable(
            spark, f"{path}/totals", self._SCHEMA, ["word"], self._add_up
        )
        self._files = LogTable(spark, f"{path}/files", "file_name string")

    def initialise(self, counts: DataFrame) -> None:
        """Seed the totals from partial counts. Does nothing if the table is already populated."""
        if not self._totals.steps():
            self._totals.add(0, self._of_step(merge_counts(counts), self._BEFORE_ALL))

    @scratch_scope()
    def refresh(self, lines: DataFrame) -> bool:
        """Add the word counts of unprocessed files; return whether there were any such files."""
        step = self._totals.next_step()
        input_files = lines.select("file_name").distinct()
        processed_files = self._files.read(before=step)
        self._files.write(
            step, input_files.join(processed_files, "file_name", "left_anti")
        )
        new_files = self._files.read_step(step)
        if new_files.isEmpty():
            return False

        new_lines = lookup_join(lines, new_files, ["file_name"], "left_semi")
        self._totals.add(
            step, self._of_step(word_counts(new_lines, rule=self._rule), step)
        )
        return True

    @staticmethod
    def _of_step(counts: DataFrame, step: int) -> DataFrame:
        step_columns = {"first_step": F.lit(step), "last_step": F.lit(step)}
        return counts.withColumns(step_columns).withColumn(
            "last_added", F.col("word_count")
        )

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("word").agg(
            sum_counts().alias("word_count"),
            F.min("first_step").alias("first_step"),
            F.max("last_step").alias("last_step"),
            F.max_by("last_added", "last_step").alias("last_added"),
        )

    def read(self) -> DataFrame:
        """Return each ``word_count`` with its ``old_count`` and what the last refresh ``added``."""
        latest_step = self._totals.next_step() - 1
        added = F.when(
            F.col("last_step") == latest_step, F.col("last_added")
        ).otherwise(0)
        old_count = F.when(
            F.col("first_step") < latest_step, F.col("word_count") - added
        )
        return self._totals.read().select(
            "word", old_count.alias("old_count"), added.alias("added"), "word_count"
        )


class CustomerSummary:
    """Order count, spend and first and last sale per customer, updated one batch at a time.

    Late-arriving lines may belong to an invoice from an earlier batch. All invoice keys are
    therefore stored, and an invoice increments the order count only the first time it is seen. Each
    batch writes only its own invoices and customers.
    """

    _SCHEMA = (
        f"customer_id bigint, num_orders bigint, total_spent {CENTS_TYPE}, first_ts timestamp, "
        "last_ts timestamp, last_batch_no int"
    )
    _INVOICE = ["customer_id", "invoice_no"]

    def __init__(self, spark: SparkSession, path: str):
        self._summary = KeyedTable(
            spark, f"{path}/summary", self._SCHEMA, ["customer_id"], self._add_up
        )
        invoice_schema = "customer_id bigint, invoice_no string, attempt bigint"
        self._invoices = KeyedTable(
            spark, f"{path}/invoices", invoice_schema, self._INVOICE, lambda df: df
        )

    def refresh(self, lines: DataFrame) -> list[int]:
        """Apply the pending batches in ``lines`` in order and return their batch numbers.

        Progress is committed after each batch.
        """
        pending = sorted(set(list_batch_numbers(lines)) - set(self.applied()))
        for batch_no in pending:
            self._apply(lines.where(F.col("batch_no") == batch_no), batch_no)
        return pending

    def applied(self) -> list[int]:
        """Return the batch numbers already applied to the summary, in commit order."""
        return [batch_no for batch_no, _ in self._summary.note() or []]

    @scratch_scope()
    def _apply(self, batch_df: DataFrame, batch_no: int) -> None:
        incoming = ScratchTable(
            clean_sales(batch_df)
            .groupBy(*self._INVOICE)
            .agg(
                F.sum("total_amount").alias("total_spent"),
                F.min("invoice_ts").alias("first_ts"),
                F.max("invoice_ts").alias("last_ts"),
                F.max("batch_no").alias("last_batch_no"),
            )
        )
        # Ignore invoice keys from attempts that were never committed to the summary.
        commits = self._summary.note() or []
        attempt = self._invoices.next_step()
        is_committed = F.col("attempt").isin(
            [prior_attempt for _, prior_attempt in commits]
        )
        seen = self._invoices.lookup(incoming.rows).where(is_committed)
        already_counted = seen.select(
            *self._INVOICE, F.lit(0).alias("num_orders")
        ).distinct()
        deltas = incoming.rows.join(already_counted, self._INVOICE, "left").fillna(
            1, ["num_orders"]
        )
        self._invoices.add(
            attempt, incoming.select(*self._INVOICE, F.lit(attempt).alias("attempt"))
        )
        self._summary.add(
            self._summary.next_step(), deltas, [*commits, (batch_no, attempt)]
        )

    @staticmethod
    def _add_up(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("customer_id").agg(
            F.sum("num_orders").alias("num_orders"),
            F.sum("total_spent").alias("total_spent"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("last_batch_no").alias("last_batch_no"),
        )

    def read(self) -> DataFrame:
        """Return the customer summary across all applied batches."""
        avg_order_value = average_in_cents(F.col("total_spent"), F.col("num_orders"))
        return self._summary.read().select(
            "customer_id",
            "num_orders",
            "total_spent",
            avg_order_value.alias("avg_order_value"),
            "first_ts",
            "last_ts",
            "last_batch_no",
        )
