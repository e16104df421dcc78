"""Heat alerts that remain correct with arbitrarily late and out-of-order readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.sensor_history import (
    DEFAULT_HEAT_THRESHOLDS,
    HeatLimits,
    detect_heat_episodes,
    to_heat_points,
)
from tallymill.operators.sensors import filter_complete_readings, sensor_readings
from tallymill.plans.joins import lookup_join
from tallymill.plans.scratch import ScratchTable, materialize
from tallymill.sources.keyed import KeyedTable
from tallymill.sources.versioned import LogTable
from tallymill.streaming.runner import (
    CONTINUOUS,
    RunningStream,
    StreamOptions,
    start_foreach_batch,
    get_table_path,
)

_ALERT_KEY_COLUMNS = ["sensor_id", "opened_at"]
_ALERT_VALUE_COLUMNS = ["cleared_at", "peak_temp", "time_count"]
_CHANGE_SCHEMA = (
    "batch_no int, sensor_id string, opened_at timestamp, alert_change string, "
    "cleared_at timestamp, peak_temp double, time_count bigint"
)
_READING_SCHEMA = "sensor_id string, reading_ts timestamp, temperature double"
# Per-sensor state: the latest event time and the open alert, if any.
_SENSOR_STATE_SCHEMA = "sensor_id string, latest timestamp, opened_at timestamp, peak_temp double, time_count bigint"


class HeatAlertTables:
    """Tables backing the heat alert stream at ``path``, readable from any application.

    A sensor with only in-order readings is updated incrementally from a single state row, which
    summarizes its open alert as one point. History is read only for sensors with out-of-order
    readings, starting from the alert that the earliest such reading falls into.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        limits: HeatLimits = DEFAULT_HEAT_THRESHOLDS,
    ):
        def create_upsert_table(
            table_dir: str, schema: str, *key_columns: str
        ) -> KeyedTable:
            def get_latest_records(df: DataFrame) -> DataFrame:
                latest_record = F.max_by(F.struct(*df.columns), "as_of").alias("last")
                return df.groupBy(*key_columns).agg(latest_record).select("last.*")

            return KeyedTable(
                spark,
                table_dir,
                f"{schema}, as_of bigint",
                ["sensor_id"],
                get_latest_records,
            )

        self._path, self._limits = path, limits
        self._changes = LogTable(spark, f"{path}/changes", _CHANGE_SCHEMA)
        self._alerts = create_upsert_table(
            get_table_path(path), _CHANGE_SCHEMA, *_ALERT_KEY_COLUMNS
        )
        self._progress = create_upsert_table(
            f"{path}/progress", _SENSOR_STATE_SCHEMA, "sensor_id"
        )
        self._points = KeyedTable(
            spark,
            f"{path}/points",
            _READING_SCHEMA,
            ["sensor_id"],
            _aggregate_max_temperature,
        )

    def start(
        self, raw: DataFrame, options: StreamOptions = CONTINUOUS
    ) -> RunningStream:
        """Start updating the tables from a stream of raw readings. ``batch_no`` is optional."""
        if "batch_no" not in raw.columns:
            raw = raw.withColumn("batch_no", F.lit(None).cast("int"))
        readings = filter_complete_readings(sensor_readings(raw, lateness=None))
        return start_foreach_batch(
            readings, self._apply, self.current, self._progress, self._path, options
        )

    def current(self) -> DataFrame:
        """Return one row per alert, including open alerts, based on all readings so far."""
        return _exclude_withdrawn_alerts(self._alerts.read())

    def changes(self) -> DataFrame:
        """Return each step's new, updated and withdrawn alerts, with its highest ``batch_no``."""
        return self._changes.read()

    def _apply(self, readings: DataFrame, step: int) -> None:
        max_batch_no = F.max("batch_no").alias("batch_no")
        event_time = F.col("reading_ts")
        incoming = ScratchTable(_aggregate_max_temperature(readings, max_batch_no))
        time_ranges = incoming.rows.groupBy("sensor_id").agg(
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
            max_batch_no,
        )
        state = self._progress.lookup(
            incoming.rows.select("sensor_id").distinct(), before=step
        )
        sensors = materialize(time_ranges.join(state, "sensor_id", "left"))
        is_out_of_order = F.coalesce(F.col("first") <= F.col("latest"), F.lit(False))
        batch_no, any_out_of_order = sensors.agg(
            max_batch_no, F.bool_or(is_out_of_order)
        ).first()

        open_alert_state = sensors.where(
            ~is_out_of_order & F.col("opened_at").isNotNull()
        )
        old_alerts = open_alert_state.withColumn(
            "cleared_at", F.lit(None).cast("timestamp")
        )
        old_alerts = old_alerts.select(*_ALERT_KEY_COLUMNS, *_ALERT_VALUE_COLUMNS)
        points = to_heat_points(incoming.rows).union(old_alerts.drop("cleared_at"))
        if any_out_of_order:
            alerts, history = self._affected(sensors.where(is_out_of_order), step)
            old_alerts = old_alerts.unionByName(alerts)
            points = points.unionByName(to_heat_points(history))

        diff = _diff_alerts(old_alerts, detect_heat_episodes(points, self._limits))
        audit_columns = {"batch_no": F.lit(batch_no).cast("int"), "as_of": F.lit(step)}
        diff_table = ScratchTable(diff.withColumns(audit_columns))
        changes = diff_table.where(F.col("alert_change").isNotNull())
        self._changes.write(step, changes.rows)
        self._alerts.add(step, changes)
        self._points.add(step, incoming)

        open_alerts = _exclude_withdrawn_alerts(diff_table.rows).where(
            F.col("cleared_at").isNull()
        )
        latest_times = sensors.select(
            "sensor_id", F.greatest("last", "latest").alias("latest")
        )
        self._progress.add(
            step,
            latest_times.join(open_alerts, "sensor_id", "left").withColumns(
                audit_columns
            ),
        )

    def _affected(self, sensors: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
        """Return the alerts and points to reprocess from each sensor's ``first`` time onward."""
        sensors = sensors.select("sensor_id", "first")
        stored = _exclude_withdrawn_alerts(
            self._alerts.lookup(sensors, before=step)
        ).join(sensors, "sensor_id")
        is_affected = F.coalesce(F.col("cleared_at") >= F.col("first"), F.lit(True))
        alerts = materialize(stored.where(is_affected).drop("first"))
        start_times = sensors.union(alerts.select(*_ALERT_KEY_COLUMNS))
        cutoffs = start_times.groupBy("sensor_id").agg(F.min("first").alias("since"))
        points = lookup_join(
            self._points.nearby(sensors, before=step), cutoffs, ["sensor_id"]
        )
        return alerts, points.where(F.col("reading_ts") >= F.col("since"))


def start_heat_alerts(
    raw: DataFrame,
    path: str,
    options: StreamOptions = CONTINUOUS,
    limits: HeatLimits = DEFAULT_HEAT_THRESHOLDS,
) -> RunningStream:
    """Start a stream that maintains a heat alert table, updating open alerts until they clear."""
    return HeatAlertTables(raw.sparkSession, path, limits).start(raw, options)


def _aggregate_max_temperature(readings: DataFrame, *more: Column) -> DataFrame:
    max_temperature = F.max("temperature").alias("temperature")
    return readings.groupBy("sensor_id", "reading_ts").agg(max_temperature, *more)


def _exclude_withdrawn_alerts(alerts: DataFrame) -> DataFrame:
    """Return the alerts that have not been withdrawn."""
    return alerts.where(F.col("time_count").isNotNull()).select(
        *_ALERT_KEY_COLUMNS, *_ALERT_VALUE_COLUMNS
    )


def _diff_alerts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return alerts from both inputs with their new values; ``alert_change`` is null if equal."""
    change_type = (
        F.when(F.col("old").isNull(), "new")
        .when(F.col("time_count").isNull(), "withdrawn")
        .when(~F.col("old").eqNullSafe(F.struct(*_ALERT_VALUE_COLUMNS)), "updated")
    )
    joined = before.select(
        *_ALERT_KEY_COLUMNS, F.struct(*_ALERT_VALUE_COLUMNS).alias("old")
    ).join(after, _ALERT_KEY_COLUMNS, "full")
    return joined.select(
        *_ALERT_KEY_COLUMNS, change_type.alias("alert_change"), *_ALERT_VALUE_COLUMNS
    )
