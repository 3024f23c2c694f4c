"""Production and weather reports.  Each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwatch.operators import analytics as A
from pitwatch.operators import metrics as M
from pitwatch.operators import mine_machines as U
from pitwatch.plans.inputs import Inputs
from pitwatch.session import new_run_dir
from pitwatch.sinks import tables
from pitwatch.sinks.schemas import MONTHLY_REPORT


def monthly_production_by_mine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly tonnage, reporting days and mean grade per mine."""
    i = Inputs(spark, base_dir)
    return A.monthly_production_by_mine(i.clean, i.daily_prod)


def production_by_mine_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly tonnage by the mines' registry status, unregistered mines included."""
    i = Inputs(spark, base_dir)
    return A.production_by_mine_status(i.daily_prod, i.registry)


def production_rollup_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clamped tonnage by month, mine and shift with subtotals and a grand total."""
    return A.production_rollup_cube(Inputs(spark, base_dir).clean)


def shift_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day versus night tonnage and grade per mine and month."""
    return A.shift_comparison(Inputs(spark, base_dir).clean)


def mine_daily_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mines ranked by production on each day, ties sharing a rank."""
    return A.mine_daily_rank(Inputs(spark, base_dir).daily_prod)


def tonnage_weighted_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tonnage-weighted and plain mean grade per mine and month."""
    return A.tonnage_weighted_grade(Inputs(spark, base_dir).clean)


def rain_vs_dry_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean daily production on rainy versus dry days per mine."""
    i = Inputs(spark, base_dir)
    return A.rain_vs_dry_production(i.daily_prod, M.rainfall_by_date(i.daily_prod, i.weather))


def rain_lag_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean production on days after a rainy day versus other days per mine."""
    i = Inputs(spark, base_dir)
    return A.rain_lag_production(i.daily_prod, i.weather)


def production_zscore_anomaly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mine-days more than three deviations from the mine's mean production."""
    return A.production_zscore_anomaly(Inputs(spark, base_dir).daily_prod)


def cumulative_production_ytd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running year-to-date production per mine."""
    return A.cumulative_production_ytd(Inputs(spark, base_dir).daily_prod)


def mine_production_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mine's share of all mines' monthly production."""
    return A.mine_production_share(Inputs(spark, base_dir).daily_prod)


def production_month_over_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mine's monthly tonnage against the calendar month before."""
    i = Inputs(spark, base_dir)
    return A.production_month_over_month(A.monthly_production_by_mine(i.clean, i.daily_prod))


def mine_day_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Utilization and fuel efficiency of each mine's own machines per day."""
    i = Inputs(spark, base_dir)
    return U.mine_day_utilization(i.daily_prod, i.mine_usage)


def production_activity_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mine-days on which the production log and the machines disagree."""
    i = Inputs(spark, base_dir)
    return U.production_activity_mismatch(i.daily_prod, i.mine_usage)


def downtime_production_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tons each mine lost to machine downtime, apart from the effect of rain."""
    i = Inputs(spark, base_dir)
    return U.downtime_production_loss(i.daily_prod, i.mine_usage, i.weather)


def write_monthly_report(inputs: Inputs, table_dir: str) -> DataFrame:
    """Replace the dashboard's table with the report on all months and return its rows."""
    report = U.monthly_mine_report(inputs.clean, inputs.mine_usage, inputs.weather, inputs.registry)
    tables.replace(tables.conform(report, MONTHLY_REPORT), table_dir, sort_by=["mine_id", "month"])
    return tables.read_table(inputs.spark, table_dir, MONTHLY_REPORT)


def monthly_mine_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production, grade, machine use, fuel and weather impact per mine and month, as a dashboard table."""
    return write_monthly_report(Inputs(spark, base_dir), new_run_dir(spark, "monthly_mine_report"))
