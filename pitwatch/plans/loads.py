"""The metrics job end to end, its loads into the metrics table, and checks of that table.

Table folders are written through :mod:`pitwatch.sinks.tables`, so every write
becomes visible all at once and a run id is appended at most once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwatch.functions.columns import month_of, parse_reading_ts
from pitwatch.operators import loads as L
from pitwatch.operators import metrics as M
from pitwatch.operators import sensors as S
from pitwatch.plans.inputs import FileInputs, Inputs
from pitwatch.plans.metrics import detail_parts
from pitwatch.session import new_run_dir, shared_root
from pitwatch.sinks import tables
from pitwatch.sinks.schemas import DAILY_METRICS, DETAIL_DAYS, DETAIL_MACHINES, METRICS_TABLE
from pitwatch.sources.sensor_csv import parse_sensor_lines, parse_sensor_rows, quarantine_lines
from pitwatch.sources.sql_dump import parse_production_inserts
from pitwatch.sources.weather import flatten_payloads


def metric_loads_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the stored metrics table that break its rules, counted per key and rule."""
    return L.metric_loads_validation(Inputs(spark, base_dir).metric_loads)


def metrics_sink_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current value of each mine-day in the stored metrics: the row of its latest load."""
    return L.current_metrics(Inputs(spark, base_dir).metric_loads)


def metrics_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mine-days whose freshly computed metrics differ from the stored current ones."""
    i = Inputs(spark, base_dir)
    return L.metrics_reconcile(i.daily_metrics, L.current_metrics(i.metric_loads))


def audit_stages(i: Inputs) -> dict[str, DataFrame]:
    return {
        "dump_statements": i.statements.select("file_name", "stmt_no").distinct(),
        "production_tuples": i.tuples,
        "current_production": i.current,
        "sensor_lines": i.sensor_lines,
        "sensor_rows": i.sensor_rows,
        "weather_days": i.weather,
        "daily_metrics": i.daily_metrics,
    }


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts of each input stage and of the output of one metrics run."""
    i = Inputs(spark, base_dir)
    return run_audit(i, _line_stats(i))


def _declared(metrics: DataFrame) -> DataFrame:
    """The run's metric columns, checked against the metrics table's declared types."""
    declared = T.StructType([f for f in METRICS_TABLE.fields if f.name not in ("load_id", "loaded_at")])
    return tables.conform(metrics, declared)


def append_metrics(metrics: DataFrame, table_dir: str, load_id: int, loaded_at: str) -> DataFrame:
    """Append one run's mine-day metrics to the metrics table (created if absent).

    The frame is checked against the table's declared schema first; a frame
    missing a column or carrying one of another type adds nothing.  A plain
    append: the same run appended twice is there twice.  Returns every row of
    the table after the append.
    """
    rows = tables.conform(L.stamped(_declared(metrics), load_id, loaded_at), METRICS_TABLE)
    tables.append(rows, table_dir, run_id=f"load-{load_id}-{uuid.uuid4().hex}", sort_by=["date", "mine_id"])
    return tables.read_table(metrics.sparkSession, table_dir, METRICS_TABLE)


def _months(days: DataFrame) -> list[str]:
    """The calendar months that a table has dates in."""
    return sorted(row.month for row in days.select(month_of("date").alias("month")).distinct().collect())


def replace_metrics(metrics: DataFrame, table_dir: str, load_id: int, loaded_at: str) -> DataFrame:
    """Upsert one run's mine-day metrics so each mine-day holds one current row.

    Only months that the run has days in are merged and written anew, in one commit; the files
    of the others stay.  A table that isn't kept by month, as after plain appends, is rewritten
    once.  Running the merge again with the same run gives the same table.
    """
    spark = metrics.sparkSession
    read_version = tables.version(spark, table_dir)
    updates = tables.conform(L.stamped(_declared(metrics), load_id, loaded_at), METRICS_TABLE)
    stored, by_month = tables.read_table(spark, table_dir, METRICS_TABLE), tables.is_partitioned(spark, table_dir, "month")
    months = _months(updates) if by_month else []
    if by_month:
        stored = stored.where(month_of("date").isin(months))
    merged = L.keyed_replace(L.current_metrics(stored), updates).withColumn("month", month_of("date"))
    if by_month:
        tables.replace_partitions(merged, table_dir, "month", months, sort_by=["date", "mine_id"], read_version=read_version)
    else:
        tables.replace(merged, table_dir, sort_by=["date", "mine_id"], partition_by=["month"], read_version=read_version)
    return tables.read_table(spark, table_dir, METRICS_TABLE)


@dataclass(frozen=True)
class RunFolders:
    """Where one deployment of the metrics job keeps its tables."""

    root: str

    @property
    def metrics(self) -> str:
        return f"{self.root}/daily_metrics"

    @property
    def detail_days(self) -> str:
        return f"{self.root}/detail_days"

    @property
    def detail_machines(self) -> str:
        return f"{self.root}/detail_machines"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/sensor_quarantine"

    @property
    def audit(self) -> str:
        return f"{self.root}/load_audit"


def _line_stats(inputs: Inputs) -> DataFrame | None:
    """Per (date, machine) counts over every de-duplicated line, unreadable ones included.

    Lines with an unreadable time or no machine form their own null groups.
    The machine-day stats of the run are this table without those groups,
    and the run's audit sums it, so the audit needs no extra pass over the
    sensor data.  Only possible while the machine-day stats are not yet built.
    """
    if "machine_stats" in inputs.__dict__:
        return None
    stats = S.machine_day_stats(parse_sensor_lines(inputs.sensor_lines, keep_unreadable=True))
    inputs.machine_stats = stats.where(F.col("date").isNotNull() & F.col("equipment_id").isNotNull())
    return stats


def run_audit(inputs: Inputs, line_stats: DataFrame | None) -> DataFrame:
    """Stage counts of a run; sensor counts come from the per-line stats when available."""
    stages = audit_stages(inputs)
    if line_stats is None:
        return L.stage_counts(stages)
    counted = L.stage_counts({k: v for k, v in stages.items() if k not in ("sensor_lines", "sensor_rows")})
    sensor = line_stats.agg(
        F.coalesce(F.sum("readings"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("date").isNotNull(), F.col("readings"))), F.lit(0))
        .cast("bigint").alias("rows"))
    seen = sensor.select(F.inline(F.array(
        F.struct(F.lit("sensor_lines").alias("stage"), F.col("lines").alias("rows")),
        F.struct(F.lit("sensor_rows").alias("stage"), F.col("rows").alias("rows")))))
    return counted.unionByName(seen)


def run_metrics_job(inputs: Inputs, folders: RunFolders, run_id: str,
                    write_detail: bool = True) -> DataFrame:
    """One run of the metrics job; safe to stop at any point and start again.

    All outputs (quarantined lines, the parts of the detail rows, the stage counts and the
    mine-day metrics) are first written in full to fresh folders; only then
    are they committed, one marker per table, the metrics table last.  An
    error in any output therefore leaves every table as it was, and a run
    stopped once all is written is finished by its restart, which computes
    nothing again and commits only what is missing; nothing is appended twice.  With no current
    production the run writes nothing.  Returns the run's rows in the
    metrics table.
    """
    spark = inputs.spark
    if run_id in tables.committed_runs(spark, folders.metrics):
        return run_rows(spark, folders.metrics, run_id)
    if written := tables.recorded_staged(spark, folders.metrics, run_id):
        tables.commit_staged(spark, written)
        return run_rows(spark, folders.metrics, run_id)
    line_stats = _line_stats(inputs)
    # Stages read by several outputs; all are per shift, per machine-day or
    # per day, so they stay small next to the sensor input.
    # Each comes after what it is made from, which Spark then reads from memory.
    shared = [inputs.tuples, inputs.current, inputs.dpq, inputs.machine_stats, inputs.weather]
    if line_stats is not None:
        shared.insert(0, line_stats)
    for df in shared:
        df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not inputs.current.isEmpty():
            metrics = tables.conform(inputs.daily_metrics, DAILY_METRICS)
            staged = [tables.stage_append(quarantine_lines(inputs.sensors_landed), folders.quarantine,
                                          run_id, sort_by=["source_file", "line_no"])]
            if write_detail:
                for part, folder, schema in zip(detail_parts(inputs), (folders.detail_days, folders.detail_machines),
                                                (DETAIL_DAYS, DETAIL_MACHINES)):
                    rows = tables.conform(part.withColumn("run_id", F.lit(run_id)), schema)
                    staged.append(tables.stage_append(rows, folder, run_id, sort_by=["date"]))
            audit = run_audit(inputs, line_stats).select("stage", "rows")
            staged.append(tables.stage_append(audit, folders.audit, run_id))
            staged.append(tables.stage_append(metrics, folders.metrics, run_id, sort_by=["date", "mine_id"]))
            tables.record_staged(spark, folders.metrics, run_id, staged)
            tables.commit_staged(spark, staged)
    finally:
        for df in shared:
            df.unpersist()
    return run_rows(spark, folders.metrics, run_id)


def read_detail(spark: SparkSession, folders: RunFolders) -> DataFrame:
    """The detail rows of all runs, made from their stored parts.

    The parts grow with mines and machines, the rows with the square of their product.
    """
    days = tables.read_table(spark, folders.detail_days, DETAIL_DAYS)
    machines = tables.read_table(spark, folders.detail_machines, DETAIL_MACHINES)
    return M.fan_out(days, machines, keys=("run_id", "date")).drop("run_id")


def run_rows(spark: SparkSession, table_dir: str, run_id: str) -> DataFrame:
    """Rows a committed run appended to a table (empty if it never committed)."""
    paths = tables.run_paths(spark, table_dir, run_id)
    if not paths:
        return spark.createDataFrame([], DAILY_METRICS)
    return spark.read.schema(DAILY_METRICS).parquet(*paths)


def daily_production_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole job: landed inputs to mine-day metrics appended to the job's metrics table.

    Every call is a run of its own, so two calls append twice.
    """
    folders = RunFolders(f"{shared_root(spark)}/pitwatch/metrics_job/tables")
    return run_metrics_job(Inputs(spark, base_dir), folders, run_id=f"run-{uuid.uuid4().hex}")


def landed_files_etl(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job from raw SQL and CSV files, with the metrics of each mine's own machines.

    Every call is a run of its own and appends its rows to the table of this job.
    """
    folders = RunFolders(f"{shared_root(spark)}/pitwatch/files_job/tables")
    return run_metrics_job(FileInputs(spark, base_dir), folders, run_id=f"run-{uuid.uuid4().hex}", write_detail=False)


def affected_dates(full: Inputs, cutoff: str) -> DataFrame:
    """Dates touched by inputs that arrived after ``cutoff``.

    Only the late rows are parsed: statements exported after the cutoff,
    sensor lines received after it (reading time only, no de-duplication)
    and weather fetches made after it.
    """
    late = F.lit(cutoff).cast("timestamp_ntz")
    prod = parse_production_inserts(full.statements.where(F.col("exported_at") > late)).select("date")
    sensor = (full.sensors_landed.where(F.col("received_at") > late)
              .select(F.to_date(parse_reading_ts("timestamp")).alias("date"))
              .where(F.col("date").isNotNull()))
    weather = flatten_payloads(full.payloads.where(F.col("fetched_at") > late)).select("date")
    return prod.unionByName(sensor).unionByName(weather).distinct()


def affected_keys(full: Inputs, dates: DataFrame) -> DataFrame:
    """Mine-days whose metrics can change when the given dates change.

    A late export changes its own mine-days and, through the fleet fuel
    ratio, every mine on those dates; a late sensor row or weather fetch
    changes every mine on its dates.  Through the trailing mean, each changed
    mine-day also changes the mine's next two reported dates.
    """
    days = full.dpq.select("date", "mine_id")
    w = Window.partitionBy("mine_id").orderBy("date")
    ordered = days.withColumn("_n", F.row_number().over(w))
    hit_n = ordered.join(dates, "date", "left_semi").select("mine_id", F.col("_n").alias("_hit"))
    follow = (hit_n.select("mine_id", F.explode(F.array(F.col("_hit"), F.col("_hit") + 1,
                                                        F.col("_hit") + 2)).alias("_n"))
              .distinct())
    return ordered.join(follow, ["mine_id", "_n"], "left_semi").select("date", "mine_id")


def refreshed_days(full: Inputs, keys: DataFrame) -> DataFrame:
    """Metrics of the mine-days ``keys``, computed from all inputs.

    Sensor lines are narrowed to the affected dates before they are
    de-duplicated and aggregated, so the sensor work scales with what
    arrived late, not with the whole history.  The affected dates are at
    most one row per calendar day, so they are broadcast.
    """
    dates = F.broadcast(keys.select("date").distinct())
    landed = (full.sensors_landed
              .withColumn("date", F.to_date(parse_reading_ts("timestamp")))
              .join(dates, "date", "left_semi").drop("date"))
    fleet = S.fleet_daily_utilization(S.machine_day_stats(S.machine_readings(parse_sensor_rows(landed))))
    fresh = M.daily_metrics(full.dpq, fleet, full.weather).join(keys, ["date", "mine_id"], "left_semi")
    return fresh.select(*DAILY_METRICS.fieldNames())


def refresh_metrics(full: Inputs, table_dir: str, cutoff: str) -> None:
    """Bring a stored table of mine-day metrics, kept by month, up to date with what landed after ``cutoff``.

    Only months with an affected mine-day are written anew.
    """
    spark, read_version = full.spark, tables.version(full.spark, table_dir)
    keys = affected_keys(full, affected_dates(full, cutoff)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        months = _months(keys)
        stored = tables.read_table(spark, table_dir, DAILY_METRICS).where(month_of("date").isin(months))
        merged = stored.join(keys, ["date", "mine_id"], "left_anti").unionByName(refreshed_days(full, keys))
        if months:
            tables.replace_partitions(merged.withColumn("month", month_of("date")), table_dir, "month", months,
                                      sort_by=["date", "mine_id"], read_version=read_version)
    finally:
        keys.unpersist()


def incremental_refresh(spark: SparkSession, base_dir: str, cutoff: str, table_dir: str) -> DataFrame:
    """Build the metrics from inputs landed by ``cutoff``, then fold in the rest."""
    first = tables.conform(Inputs(spark, base_dir, cutoff=cutoff).daily_metrics, DAILY_METRICS)
    tables.replace(first.withColumn("month", month_of("date")), table_dir, sort_by=["date", "mine_id"], partition_by=["month"])
    refresh_metrics(Inputs(spark, base_dir), table_dir, cutoff)
    return tables.read_table(spark, table_dir, DAILY_METRICS)


def metrics_incremental_refresh(spark: SparkSession, base_dir: str,
                                cutoff: str = "2025-09-01 00:00:00") -> DataFrame:
    """Metrics built from inputs landed by a cutoff, then refreshed with the rest."""
    return incremental_refresh(spark, base_dir, cutoff, new_run_dir(spark, "metrics_refresh"))
