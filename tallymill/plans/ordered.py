"""Window functions for groups that are too large for one task, including the whole table.

A window shuffles all rows of a key to one task. ``ordered_scan`` instead range-partitions each
oversized group into slices by sort key, using sampled boundaries. Each slice runs an ordinary
window. A one-row summary per slice then supplies the carry for the other slices, such as the
number of preceding rows. Sampling affects only how balanced the slices are, never the result.

    ordered_scan(
        sales, by=["customer_id"], order=["invoice_ts"],
        position=row_number(), cumulative_spend=running_sum("line_amount"),
    )
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallymill.functions.numbers import add_present
from tallymill.plans.limits import MIN_SLICE_ROWS, SAMPLES_PER_SLICE, task_count
from tallymill.plans.scratch import ScratchTable, ensure_materialized
from tallymill.session import get_shuffle_partitions
from tallymill.sources.schemas import quoted

_SLICES_PER_PARTITION = 4
_MAX_SLICES = 50_000
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


class WindowMeasure(NamedTuple):
    """A window function decomposed into within-slice and cross-slice steps.

    In addition to the input columns, the steps may use ``_lead`` (the first sort column).
    ``summary`` may use ``_key`` (the full sort key) and ``_at_cut`` (whether the row ties with the
    next slice boundary on ``_lead``). ``local`` and ``combine`` may use ``_position`` (the row
    number within the slice).
    """

    local: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def ordered_scan(
    table: DataFrame | ScratchTable,
    by: Sequence[str],
    order: Sequence[Column | str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure over a window partitioned by ``by`` and sorted by ``order``.

    Sorting is ascending with nulls first; negate a numeric column to sort descending. Rows that tie
    on all sort columns get an arbitrary but consistent order. An empty ``by`` treats the table as
    one group. The input is scanned several times, so it is materialized first if necessary.
    """
    df = ensure_materialized(table).rows
    spark = df.sparkSession
    input_cols = [quoted(name) for name in df.columns]
    group_cols = list(by) or ["_all"]
    # A row's file position is stable across retries and lets boundaries fall between duplicates.
    sort_cols = ["_lead", *order[1:], "_row"]
    df = df.withColumns(
        {
            "_lead": _to_column(order[0]),
            "_row": F.xxhash64("_metadata.file_name", "_metadata.row_index"),
            "_all": F.col("_metadata.row_index") >= 0,
        }
    ).withColumns(
        {"_key": F.struct(*group_cols, *sort_cols), "_hash": F.xxhash64(*group_cols)}
    )

    row_count = df.count()
    max_slices = min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), _MAX_SLICES)
    rows_per_slice = max(row_count // max_slices, MIN_SLICE_ROWS.of(spark))
    boundaries = (
        _sample_slice_boundaries(df, rows_per_slice)
        if row_count > rows_per_slice
        else []
    )
    if not boundaries:
        window = Window.partitionBy(*group_cols).orderBy(*sort_cols)
        return _scan_slices(df, window, measures).select(*input_cols, *measures)

    df = _assign_slices(df, boundaries)
    # Safe to broadcast: at most two summaries per boundary, so bounded regardless of input size.
    carries_df = F.broadcast(_compute_carries(df, group_cols, measures))
    # Assign slices round-robin, since hash partitioning could put several on the same task.
    num_tasks = task_count(spark, row_count, rows_per_slice)
    task = F.pmod(
        F.col("_hash") % num_tasks + F.zeroifnull("_slice"), F.lit(num_tasks)
    ).cast("int")
    df = df.withColumn("_task", task).repartitionById(num_tasks, "_task")
    window = Window.partitionBy("_hash", "_task", *group_cols, "_slice").orderBy(
        *sort_cols
    )
    measure_cols = [
        measure.combine(F.col(name), F.col(f"_carry_{name}")).alias(name)
        for name, measure in measures.items()
    ]
    return (
        _scan_slices(df, window, measures)
        .withColumn("_group", F.struct(*group_cols))
        .join(carries_df, ["_group", "_slice"], "left")
        .select(*input_cols, *measure_cols)
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _sample_slice_boundaries(df: DataFrame, rows_per_slice: int) -> list[Row]:
    """Sample JSON-encoded sort keys that split oversized groups into roughly equal slices."""
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    row_num = F.row_number().over(Window.partitionBy("_hash").orderBy("_key"))
    return (
        df.sample(samples_per_slice / rows_per_slice, seed=0)
        .withColumn("_place", row_num)
        .where(F.col("_place") % samples_per_slice == 0)
        .select("_hash", F.to_json("_key", _JSON_TIMESTAMP_OPTIONS).alias("_key"))
        .collect()
    )


def _assign_slices(df: DataFrame, boundaries: list[Row]) -> DataFrame:
    """Assign slice ids by binary search over the boundaries. Unsplit groups get a null id."""
    keys_json = "[" + ",".join(row["_key"] for row in boundaries) + "]"
    keys_schema = ArrayType(df.schema["_key"].dataType)
    keys = F.sort_array(
        F.from_json(F.lit(keys_json), keys_schema, _JSON_TIMESTAMP_OPTIONS)
    )
    strides = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance_search(offset: Column, stride: Column) -> Column:
        should_advance = F.get(keys, offset + stride - 1) <= F.col("_key")
        return F.when(should_advance, offset + stride).otherwise(offset)

    is_split = F.col("_is_cut")
    return (
        df.withColumn(
            "_is_cut", F.col("_hash").isin(list({row["_hash"] for row in boundaries}))
        )
        .withColumn("_key", F.when(is_split, F.col("_key")))
        .withColumn(
            "_slice", F.when(is_split, F.aggregate(strides, F.lit(0), advance_search))
        )
        .withColumn(
            "_at_cut", F.get(keys, F.col("_slice"))["_lead"].eqNullSafe(F.col("_lead"))
        )
    )


def _scan_slices(
    df: DataFrame, window: WindowSpec, measures: dict[str, WindowMeasure]
) -> DataFrame:
    # Apply the fully ordered window first so that windows ordered only by _lead reuse its sort.
    numbered_df = df.withColumn("_position", F.row_number().over(window))
    return numbered_df.withColumns(
        {name: measure.local(window) for name, measure in measures.items()}
    )


def _compute_carries(
    df: DataFrame, group_cols: list[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    slices = Window.partitionBy("_group").orderBy("_slice")
    carries = [
        m.carry(F.col(name), slices).alias(f"_carry_{name}")
        for name, m in measures.items()
    ]
    return (
        df.where("_is_cut")
        .groupBy(*group_cols, "_slice")
        .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
        .withColumn("_group", F.struct(*group_cols))
        .select("_group", "_slice", *carries)
    )


def _wrap_in_struct(value: Column | str) -> Column:
    """Wrap a value in a struct to distinguish a null value from a missing one."""
    return F.struct(_to_column(value).alias("value"))


def _prefer_carry(local: Column, carry: Column) -> Column:
    return F.when(carry.isNull(), local).otherwise(carry["value"])


def _sum_preceding_slices(summary: Column, slices: WindowSpec) -> Column:
    return F.sum(summary).over(slices.rowsBetween(_START, -1))


def row_number() -> WindowMeasure:
    """Compute the 1-based row number within the group, as a 64-bit integer."""
    return WindowMeasure(
        local=lambda window: F.row_number().over(window).cast("bigint"),
        summary=F.count("*"),
        carry=_sum_preceding_slices,
        combine=add_present,
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Sum ``value`` over the current row and all preceding rows."""
    return WindowMeasure(
        local=lambda window: F.sum(value).over(window.rowsBetween(_START, 0)),
        summary=F.sum(value),
        carry=_sum_preceding_slices,
        combine=add_present,
    )


def preceding_sum(value: Column | str) -> WindowMeasure:
    """Sum ``value`` over all rows before the current row."""
    return running_sum(value)._replace(
        local=lambda window: _sum_preceding_slices(_to_column(value), window)
    )


def following_sum(value: Column | str) -> WindowMeasure:
    """Sum ``value`` over all rows after the current row."""
    # Spark recomputes an unbounded-following frame for every row, so reverse the order instead.
    return WindowMeasure(
        local=lambda window: _sum_preceding_slices(
            _to_column(value), window.orderBy(F.desc("_position"))
        ),
        summary=F.sum(value),
        carry=lambda summary, slices: _sum_preceding_slices(
            summary, slices.orderBy(F.desc("_slice"))
        ),
        combine=add_present,
    )


def group_sum(value: Column | str) -> WindowMeasure:
    """Sum ``value`` over the whole group."""
    return WindowMeasure(
        local=lambda window: F.sum(value).over(window.rowsBetween(_START, _END)),
        summary=F.sum(value),
        carry=lambda summary, slices: F.sum(summary).over(
            slices.rowsBetween(_START, _END)
        ),
        combine=lambda local, carry: F.coalesce(carry, local),
    )


def preceding_max(value: Column | str) -> WindowMeasure:
    """Compute the maximum non-null value over all rows before the current row."""
    return WindowMeasure(
        local=lambda window: F.max(value).over(window.rowsBetween(_START, -1)),
        summary=F.max(value),
        carry=lambda summary, slices: F.max(summary).over(
            slices.rowsBetween(_START, -1)
        ),
        combine=F.greatest,
    )


def lag_value(value: Column | str) -> WindowMeasure:
    """Get the value from the previous row, or null for the group's first row."""
    return WindowMeasure(
        local=lambda window: F.lag(value).over(window),
        summary=F.max_by(value, "_key"),
        carry=lambda summary, slices: F.lag(summary).over(slices),
        combine=lambda local, carry: F.when(F.col("_position") == 1, carry).otherwise(
            local
        ),
    )


def first(value: Column | str) -> WindowMeasure:
    """Get the value from the group's first row, even if it is null."""
    return WindowMeasure(
        local=lambda window: F.first(value).over(window.rowsBetween(_START, _END)),
        summary=F.min_by(_wrap_in_struct(value), "_key"),
        carry=lambda summary, slices: F.first(summary).over(
            slices.rowsBetween(_START, _END)
        ),
        combine=_prefer_carry,
    )


def last(value: Column | str) -> WindowMeasure:
    """Get the value from the group's last row, even if it is null."""
    return WindowMeasure(
        local=lambda window: F.last(value).over(window.rowsBetween(_START, _END)),
        summary=F.max_by(_wrap_in_struct(value), "_key"),
        carry=lambda summary, slices: F.last(summary).over(
            slices.rowsBetween(_START, _END)
        ),
        combine=_prefer_carry,
    )


def _leading_key_range() -> list[Column]:
    return [
        F.min(_wrap_in_struct("_lead")).alias("lowest"),
        F.max(_wrap_in_struct("_lead")).alias("highest"),
    ]


def _continues_tie(summary: Column, slices: WindowSpec) -> Column:
    """Check whether a slice's first ``_lead`` value equals the previous slice's last."""
    return F.lag(summary["highest"]).over(slices).eqNullSafe(summary["lowest"])


def dense_rank() -> WindowMeasure:
    """Rank rows by the first sort column, starting at 1 and leaving no gaps."""

    def carry(summary: Column, slices: WindowSpec) -> Column:
        double_counted = F.count_if(_continues_tie(summary, slices)).over(slices)
        return _sum_preceding_slices(summary["distinct"], slices) - double_counted

    return WindowMeasure(
        local=lambda window: F.dense_rank()
        .over(window.orderBy("_lead"))
        .cast("bigint"),
        summary=F.struct(
            F.count_distinct(_wrap_in_struct("_lead")).alias("distinct"),
            *_leading_key_range(),
        ),
        carry=carry,
        combine=add_present,
    )


def rank() -> WindowMeasure:
    """Rank rows by the first sort column, starting at 1 and leaving gaps after ties."""

    def carry(summary: Column, slices: WindowSpec) -> Column:
        running_ties = F.sum(summary["at_cut"]).over(
            slices.partitionBy("_group", summary["highest"])
        )
        preceding_ties = F.when(
            _continues_tie(summary, slices), F.lag(running_ties).over(slices)
        )
        return F.struct(
            _sum_preceding_slices(summary["rows"], slices).alias("earlier"),
            preceding_ties.alias("tied"),
            summary["lowest"].alias("lowest"),
        )

    def combine(local: Column, carry: Column) -> Column:
        preceding_ties = F.when(
            _wrap_in_struct("_lead") == carry["lowest"], carry["tied"]
        )
        return add_present(add_present(local, carry["earlier"]), -preceding_ties)

    return WindowMeasure(
        local=lambda window: F.rank().over(window.orderBy("_lead")).cast("bigint"),
        summary=F.struct(
            F.count("*").alias("rows"),
            F.count_if("_at_cut").alias("at_cut"),
            *_leading_key_range(),
        ),
        carry=carry,
        combine=combine,
    )


def rank_descending(
    df: DataFrame, by: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's descending rank by ``value_col`` within its group. Nulls get a null rank."""
    # Nulls sort first, so subtract their count from the rank.
    is_null = F.col(value_col).isNull()
    ranked_df = ordered_scan(
        df,
        by,
        [-F.col(value_col)],
        _rank=rank(),
        _nulls=running_sum(is_null.cast("int")),
    )
    adjusted_rank = F.when(~is_null, F.col("_rank") - F.col("_nulls"))
    return ranked_df.withColumn(rank_col, adjusted_rank).drop("_rank", "_nulls")
