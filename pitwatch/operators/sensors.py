"""Sensor operators: per machine-day usage, fleet totals, audits and anomalies.

Inputs are rows of :func:`pitwatch.sources.sensor_csv.parse_sensor_rows`.
Machine readings are those with a non-null ``equipment_id``, compared as
written.  Sensor data is the largest input and one machine may send a third
of all rows, so aggregates lean on map-side partial aggregation, and the one
order-dependent operator (status runs) is split by machine-hour before it is
stitched per machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwatch.functions.columns import parse_reading_ts
from pitwatch.sources.sensor_csv import deal_lines

FUEL_TOTAL = "decimal(28,4)"


def machine_readings(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("equipment_id").isNotNull())


def _status_is(value: str) -> F.Column:
    return F.count_if(F.col("status") == value)


def machine_day_stats(readings: DataFrame) -> DataFrame:
    """One aggregate per (date, equipment_id) that every machine-day report reads.

    Counts by exact status text and the fuel total (null fuel skipped, 0 when
    all null).  Partial aggregation makes a hot machine cost one row per map
    task in the shuffle.
    """
    return (readings.groupBy(F.col("reading_date").alias("date"), "equipment_id")
            .agg(F.count(F.lit(1)).alias("readings"),
                 _status_is("active").alias("active_readings"),
                 _status_is("idle").alias("idle"),
                 _status_is("maintenance").alias("maintenance"),
                 _status_is("breakdown").alias("breakdown"),
                 F.coalesce(F.sum("fuel_consumption"), F.lit(0)).cast(FUEL_TOTAL).alias("fuel_total")))


def utilization(active: str = "active_readings", total: str = "readings") -> F.Column:
    return F.col(active).cast("double") / F.col(total).cast("double") * 100.0


def equipment_utilization(stats: DataFrame) -> DataFrame:
    return stats.select("date", "equipment_id", "readings", "active_readings",
                        utilization().alias("equipment_utilization"))


def equipment_fuel(stats: DataFrame) -> DataFrame:
    return stats.select("date", "equipment_id", "fuel_total")


def idle_fuel_burn(readings: DataFrame) -> DataFrame:
    """Fuel burned while a machine reported exactly 'idle', per machine and day.

    Idle burn is fuel spent without work; its share of the machine's fuel
    points at machines left running between jobs.
    """
    idle = F.col("status") == "idle"
    return (readings.groupBy(F.col("reading_date").alias("date"), "equipment_id")
            .agg(F.count_if(idle).alias("idle_readings"),
                 F.coalesce(F.sum(F.when(idle, F.col("fuel_consumption"))), F.lit(0)).cast(FUEL_TOTAL)
                 .alias("idle_fuel"),
                 F.coalesce(F.sum("fuel_consumption"), F.lit(0)).cast(FUEL_TOTAL).alias("fuel_total"))
            .withColumn("idle_fuel_share",
                        F.when(F.col("fuel_total") != 0,
                               F.col("idle_fuel").cast("double") / F.col("fuel_total").cast("double"))))


def fleet_daily_utilization(stats: DataFrame) -> DataFrame:
    """Fleet totals per day, rolled up from machine-days (no distinct count)."""
    return (stats.groupBy("date")
            .agg(F.count(F.lit(1)).alias("machines"),
                 F.sum("readings").alias("readings"),
                 F.sum("active_readings").alias("active_readings"),
                 F.sum("fuel_total").cast(FUEL_TOTAL).alias("fuel_total"))
            .select("date", "machines", "readings", "active_readings",
                    utilization().alias("equipment_utilization"), "fuel_total"))


def equipment_downtime(stats: DataFrame) -> DataFrame:
    other = (F.col("readings") - F.col("active_readings") - F.col("idle")
             - F.col("maintenance") - F.col("breakdown"))
    share = (F.col("maintenance") + F.col("breakdown")).cast("double") / F.col("readings")
    return stats.select("date", "equipment_id", "readings",
                        F.col("active_readings").alias("active"), "idle", "maintenance",
                        "breakdown", other.alias("other"), share.alias("downtime_share"))


def fleet_size_daily(readings: DataFrame) -> DataFrame:
    """Distinct machines per day as written and after trimming and upper-casing."""
    per_machine = readings.select(F.col("reading_date").alias("date"), "equipment_id").distinct()
    tidied = F.upper(F.trim("equipment_id"))
    return (per_machine.groupBy("date")
            .agg(F.count(F.lit(1)).alias("machines_exact"),
                 F.count_distinct(F.when(tidied != "", tidied)).alias("machines_tidied")))


def utilization_hourly_profile(readings: DataFrame) -> DataFrame:
    return (readings.groupBy(F.hour("reading_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), _status_is("active").alias("active_readings"))
            .select("hour", "readings", "active_readings",
                    utilization().alias("equipment_utilization")))


def _delay_micros() -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col("reading_ts"), F.col("received_at"))


def late_sensor_readings(rows: DataFrame) -> DataFrame:
    """Rows per reading day that arrived over an hour and over a day late."""
    d = _delay_micros()
    return (rows.groupBy(F.col("reading_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(d > 3600 * 1_000_000).alias("late_rows"),
                 F.count_if(d > 86400 * 1_000_000).alias("very_late_rows"),
                 F.max(d).alias("_max"))
            .select("date", "rows", "late_rows", "very_late_rows",
                    F.expr("_max div 1000000").cast("bigint").alias("max_delay_seconds")))


def top_fuel_equipment(stats: DataFrame, k: int = 3) -> DataFrame:
    """The k machines with the most fuel per day (ties by equipment_id)."""
    w = Window.partitionBy("date").orderBy(F.col("fuel_total").desc(), F.col("equipment_id").asc())
    return (stats.select("date", "equipment_id", "fuel_total")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int").alias("rank"), "equipment_id", "fuel_total"))


def sensor_rate_anomaly(stats: DataFrame, factor: float = 3.0) -> DataFrame:
    """Machine-days with more than ``factor`` times the day's mean readings per machine."""
    w = Window.partitionBy("date")
    return (stats.select("date", "equipment_id", "readings")
            .withColumn("date_mean", F.avg("readings").over(w))
            .where(F.col("readings") > factor * F.col("date_mean"))
            .withColumn("ratio", F.col("readings") / F.col("date_mean")))


def fuel_reading_outliers(readings: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings whose fuel lies more than ``threshold`` deviations from the machine's mean.

    Per-machine mean and population deviation come from one partial
    aggregate; the result (one row per machine) is joined back, and AQE
    broadcasts it when it is small.
    """
    fuel = readings.where(F.col("fuel_consumption").isNotNull())
    x = F.col("fuel_consumption").cast("double")
    stats = (fuel.groupBy("equipment_id")
             .agg(F.avg(x).alias("_mean"), F.stddev_pop(x).alias("_sd")))
    z = (x - F.col("_mean")) / F.col("_sd")
    return (fuel.join(stats, "equipment_id")
            .where(F.col("_sd") > 0)
            .select("source_file", "line_no", "equipment_id", "reading_ts", "fuel_consumption",
                    z.alias("z"))
            .where(F.abs(F.col("z")) > threshold))


def sensor_dedup(rows: DataFrame) -> DataFrame:
    """One row per distinct reading (retries and re-landed lines collapsed).

    A reading is (equipment_id, reading_ts, status, fuel_consumption) with
    null equal to null, which is how grouping keys compare.
    """
    return (rows.groupBy("equipment_id", "reading_ts", "status", "fuel_consumption")
            .agg(F.min("received_at").alias("first_received_at"),
                 F.count(F.lit(1)).alias("copies"))
            .select("equipment_id", "reading_ts", F.to_date("reading_ts").alias("reading_date"),
                    "status", "fuel_consumption", "first_received_at", "copies"))


def equipment_status_runs(distinct_readings: DataFrame) -> DataFrame:
    """Maximal runs of unchanged status in each machine's reading history.

    Readings are ordered by (reading_ts, status, fuel), nulls first.  Runs are
    first found inside machine-hour chunks, so no task sorts a whole machine's
    history.  Only the first and last run of each chunk can continue into a
    neighbouring chunk; those boundary runs (two per machine-hour at most)
    are stitched with a per-machine window, and interior runs pass through.
    """
    r = (distinct_readings.where(F.col("equipment_id").isNotNull())
         .withColumn("chunk", F.date_trunc("hour", "reading_ts")))
    order = [F.col("reading_ts").asc(), F.col("status").asc_nulls_first(),
             F.col("fuel_consumption").asc_nulls_first()]
    w_chunk = Window.partitionBy("equipment_id", "chunk").orderBy(*order)
    change = F.when(F.lag("status").over(w_chunk).eqNullSafe(F.col("status"))
                    & (F.row_number().over(w_chunk) > 1), 0).otherwise(1)
    local = (r.withColumn("_change", change)
             .withColumn("local_run", F.sum("_change").over(
                 w_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .groupBy("equipment_id", "chunk", "local_run")
             .agg(F.first("status", ignorenulls=True).alias("status"),
                  F.min("reading_ts").alias("run_start"), F.max("reading_ts").alias("run_end"),
                  F.count(F.lit(1)).alias("readings")))
    local = local.withColumn("_last", F.max("local_run").over(
        Window.partitionBy("equipment_id", "chunk")))
    is_first = F.col("local_run") == 1
    is_last = F.col("local_run") == F.col("_last")
    cols = ["equipment_id", "status", "run_start", "run_end", "readings"]
    interior = local.where(~is_first & ~is_last).select(*cols)

    boundary = local.where(is_first | is_last)
    w_machine = Window.partitionBy("equipment_id").orderBy("chunk", "local_run")
    continues = ((F.col("local_run") == 1)
                 & (F.lag("local_run").over(w_machine) == F.lag("_last").over(w_machine))
                 & F.lag("status").over(w_machine).eqNullSafe(F.col("status"))
                 & F.lag("chunk").over(w_machine).isNotNull())
    stitched = (boundary
                .withColumn("_new", F.when(continues, 0).otherwise(1))
                .withColumn("_group", F.sum("_new").over(
                    w_machine.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
                .groupBy("equipment_id", "_group")
                .agg(F.first("status", ignorenulls=True).alias("status"),
                     F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
                     F.sum("readings").cast("bigint").alias("readings"))
                .select(*cols))
    return interior.unionByName(stitched)


def sensor_file_audit(landed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per landed file: lines, repeated lines, unreadable times and late lines.

    Lines are hash-partitioned by their key first, so the timestamp parsing
    runs after the shuffle and the per-line aggregate needs no second one.
    ``tasks`` is the number of tasks that hold the lines.
    """
    ts = parse_reading_ts("timestamp")
    late = F.timestamp_diff("MICROSECOND", ts, F.col("received_at").cast("timestamp_ntz")) > 3600 * 1_000_000
    per_line = (deal_lines(landed.select("source_file", "line_no", "received_at", "timestamp"), tasks)
                .groupBy("source_file", "line_no")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.max(ts.isNull().cast("int")).alias("bad"),
                     F.max(F.coalesce(late, F.lit(False)).cast("int")).alias("late"),
                     F.min("received_at").alias("first_received_at"),
                     F.max("received_at").alias("last_received_at")))
    return (per_line.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("copies") > 1).alias("repeated_lines"),
                 F.count_if(F.col("bad") == 1).alias("bad_timestamp_lines"),
                 F.count_if((F.col("bad") == 0) & (F.col("late") == 1)).alias("late_lines"),
                 F.min("first_received_at").cast("timestamp_ntz").alias("first_received_at"),
                 F.max("last_received_at").cast("timestamp_ntz").alias("last_received_at")))
