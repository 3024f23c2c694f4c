"""Stage DataFrames of the metrics job, built lazily from a folder of landed tables.

Each stage is defined once per :class:`Inputs`, so a job that reads a stage
twice reuses the same logical plan and Spark can reuse its shuffles.
"""

from __future__ import annotations

from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.operators import metrics as M
from pitwatch.operators import mine_machines as U
from pitwatch.operators import production as P
from pitwatch.operators import sensors as S
from pitwatch.operators import weather as W
from pitwatch.operators.analytics import tidy_registry
from pitwatch.sources.sensor_csv import dedup_sensor_lines, lines_of_files, parse_sensor_lines
from pitwatch.sources.sql_dump import classify_statements, parse_production_inserts, statements_of_files
from pitwatch.sources.tables import read_table
from pitwatch.sources.weather import flatten_payloads


#: Sensor lines that a task holds at once to find copies, about 100 MB.
LINES_PER_TASK = 500_000


class Inputs:
    """Landed tables of one folder and every stage derived from them."""

    def __init__(self, spark: SparkSession, base_dir: str, cutoff: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.cutoff = cutoff

    def _read(self, name: str, arrival_col: str | None = None) -> DataFrame:
        df = read_table(self.spark, self.base_dir, name)
        if self.cutoff is not None and arrival_col is not None:
            df = df.where(F.col(arrival_col) <= F.lit(self.cutoff).cast("timestamp_ntz"))
        return df

    # landed tables
    @cached_property
    def statements(self) -> DataFrame:
        return self._read("dump_statements", "exported_at")

    @cached_property
    def sensors_landed(self) -> DataFrame:
        return self._read("equipment_sensors", "received_at")

    @cached_property
    def payloads(self) -> DataFrame:
        return self._read("weather_payloads", "fetched_at")

    @cached_property
    def mines(self) -> DataFrame:
        return self._read("mines")

    @cached_property
    def assignments(self) -> DataFrame:
        return self._read("machine_assignments")

    @cached_property
    def metric_loads(self) -> DataFrame:
        return self._read("metric_loads")

    # production
    @cached_property
    def classified(self) -> DataFrame:
        return classify_statements(self.statements)

    @cached_property
    def tuples(self) -> DataFrame:
        return parse_production_inserts(self.statements)

    @cached_property
    def current(self) -> DataFrame:
        return P.current_production(self.tuples)

    @cached_property
    def clean(self) -> DataFrame:
        return P.clean_production(self.current)

    @cached_property
    def daily_prod(self) -> DataFrame:
        return P.daily_production(self.clean)

    @cached_property
    def dpq(self) -> DataFrame:
        return P.daily_production_quality(self.clean)

    # sensors
    @cached_property
    def line_tasks(self) -> int | None:
        """Tasks that compare sensor lines; Parquet files state their number of rows, so no line is read."""
        return max(self.spark.sparkContext.defaultParallelism, ceil(self.sensors_landed.count() / LINES_PER_TASK))

    @cached_property
    def sensor_lines(self) -> DataFrame:
        return dedup_sensor_lines(self.sensors_landed, self.line_tasks)

    @cached_property
    def sensor_rows(self) -> DataFrame:
        return parse_sensor_lines(self.sensor_lines)

    @cached_property
    def readings(self) -> DataFrame:
        return S.machine_readings(self.sensor_rows)

    @cached_property
    def machine_stats(self) -> DataFrame:
        return S.machine_day_stats(self.readings)

    @cached_property
    def fleet(self) -> DataFrame:
        return S.fleet_daily_utilization(self.machine_stats)

    @cached_property
    def mine_usage(self) -> DataFrame:
        return U.mine_day_usage(self.machine_stats, self.assignments)

    # weather
    @cached_property
    def weather_flat(self) -> DataFrame:
        return flatten_payloads(self.payloads)

    @cached_property
    def weather(self) -> DataFrame:
        return W.weather_daily(self.weather_flat)

    @cached_property
    def registry(self) -> DataFrame:
        return tidy_registry(self.mines)

    # results
    @cached_property
    def daily_metrics(self) -> DataFrame:
        return M.daily_metrics(self.dpq, self.fleet, self.weather)


class FileInputs(Inputs):
    """The same stages from whole export and sensor files, with metrics of each mine's own machines."""

    @cached_property
    def statements(self) -> DataFrame:
        return statements_of_files(self._read("export_files", "exported_at"))

    @cached_property
    def sensors_landed(self) -> DataFrame:
        return lines_of_files(self._read("sensor_files", "landed_at"))

    @cached_property
    def line_tasks(self) -> int | None:
        return None  # counting the lines would read all files once more

    @cached_property
    def daily_metrics(self) -> DataFrame:
        return U.mine_metrics(self.dpq, self.mine_usage, self.weather)
