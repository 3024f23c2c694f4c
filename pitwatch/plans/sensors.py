"""Jobs over the landed sensor rows.  Each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwatch.operators import sensors as S
from pitwatch.plans.inputs import Inputs
from pitwatch.session import new_run_dir
from pitwatch.sinks import tables
from pitwatch.sinks.schemas import QUARANTINE
from pitwatch.sources.sensor_csv import lines_of_files, quarantine_lines
from pitwatch.sources.tables import read_table


def sensor_csv_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows of whole sensor CSV files, with the line that each record starts on."""
    return lines_of_files(read_table(spark, base_dir, "sensor_files"))


def sensor_csv_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable sensor lines with typed reading time and fuel."""
    return Inputs(spark, base_dir).sensor_rows


def write_quarantine(inputs: Inputs, table_dir: str) -> DataFrame:
    """Write unusable or suspicious lines to their own table and return its rows."""
    tables.replace(quarantine_lines(inputs.sensors_landed), table_dir,
                   sort_by=["source_file", "line_no"])
    return tables.read_table(inputs.spark, table_dir, QUARANTINE)


def sensor_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return write_quarantine(Inputs(spark, base_dir), new_run_dir(spark, "sensor_quarantine"))


def sensor_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct reading, retries and re-landed lines collapsed, first arrival kept."""
    return S.sensor_dedup(Inputs(spark, base_dir).sensor_rows)


def equipment_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of readings with status exactly 'active' per machine and day, in percent."""
    return S.equipment_utilization(Inputs(spark, base_dir).machine_stats)


def equipment_fuel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fuel used per machine and day over readings of every status."""
    return S.equipment_fuel(Inputs(spark, base_dir).machine_stats)


def fleet_daily_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fleet-wide machines, readings, active share and fuel per day."""
    return Inputs(spark, base_dir).fleet


def equipment_downtime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status mix per machine and day with the share in maintenance or breakdown."""
    return S.equipment_downtime(Inputs(spark, base_dir).machine_stats)


def fleet_size_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machines reporting per day, as written and after tidying the identifier."""
    return S.fleet_size_daily(Inputs(spark, base_dir).readings)


def equipment_status_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of unchanged status in each machine's de-duplicated reading history."""
    return S.equipment_status_runs(S.sensor_dedup(Inputs(spark, base_dir).sensor_rows))


def sensor_rate_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machine-days reporting over three times the day's mean readings per machine."""
    return S.sensor_rate_anomaly(Inputs(spark, base_dir).machine_stats)


def fuel_reading_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fuel readings more than four deviations from their machine's mean."""
    return S.fuel_reading_outliers(Inputs(spark, base_dir).readings)


def utilization_hourly_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fleet utilization by hour of day over the whole period."""
    return S.utilization_hourly_profile(Inputs(spark, base_dir).readings)


def late_sensor_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per reading day that arrived over an hour and over a day late."""
    return S.late_sensor_readings(Inputs(spark, base_dir).sensor_rows)


def top_fuel_equipment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three machines with the most fuel per day."""
    return S.top_fuel_equipment(Inputs(spark, base_dir).machine_stats)


def sensor_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, repeats, unreadable times and late lines per landed sensor file."""
    i = Inputs(spark, base_dir)
    return S.sensor_file_audit(i.sensors_landed, i.line_tasks)


def idle_fuel_burn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fuel burned while idle per machine and day, with its share of the machine's fuel."""
    return S.idle_fuel_burn(Inputs(spark, base_dir).readings)
