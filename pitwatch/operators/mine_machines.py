"""Production beside the use of each mine's own machines.

Readings name a machine but no mine.  Assignments say which mine a machine works at on which
days, so machine-days are tied to mines after they are aggregated: the shuffle of the readings
stays that of :func:`pitwatch.operators.sensors.machine_day_stats`, and what is joined here has
one row per machine and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwatch.functions.columns import month_of, safe_ratio
from pitwatch.operators.metrics import with_weather_impact
from pitwatch.operators.sensors import FUEL_TOTAL


def mine_day_usage(stats: DataFrame, assignments: DataFrame) -> DataFrame:
    """Machines, readings and fuel per (date, mine_id) from machine-day ``stats``.

    A machine-day goes to the assignment that holds on its date.  Where several do, the one
    that began last wins, then the one with the greater id, so no reading counts for two mines.
    Machine-days without an assignment count nowhere.
    """
    a = assignments.select(F.col("equipment_id").alias("assigned"), "mine_id", "valid_from", "valid_to", "assignment_id")
    holds = ((F.col("equipment_id") == F.col("assigned")) & (F.col("valid_from") <= F.col("date"))
             & (F.col("valid_to").isNull() | (F.col("date") <= F.col("valid_to"))))
    counts = F.struct("mine_id", "readings", "active_readings", "fuel_total",
                      (F.col("maintenance") + F.col("breakdown")).alias("down_readings"))
    return (stats.join(a, holds)
            .groupBy("date", "equipment_id").agg(F.max_by(counts, F.struct("valid_from", "assignment_id")).alias("m"))
            .select("date", "m.*").groupBy("date", "mine_id")
            .agg(F.count(F.lit(1)).alias("machines"),
                 *[F.sum(c).alias(c) for c in ("readings", "active_readings", "down_readings")],
                 F.sum("fuel_total").cast(FUEL_TOTAL).alias("fuel_total")))


def _percent_active() -> F.Column:
    return safe_ratio("active_readings", "readings") * 100.0


def mine_day_utilization(daily_prod: DataFrame, usage: DataFrame) -> DataFrame:
    """Utilization and fuel per ton of each mine's own machines, for every mine-day with production rows."""
    none = {"machines": 0, "readings": 0, "active_readings": 0}
    efficiency = F.when(F.col("readings") > 0, safe_ratio("fuel_total", "total_production_daily"))
    return (daily_prod.select("date", "mine_id", "total_production_daily").join(usage, ["date", "mine_id"], "left")
            .fillna(none)
            .select("date", "mine_id", *none, _percent_active().alias("equipment_utilization"),
                    F.coalesce("fuel_total", F.lit(0)).cast(FUEL_TOTAL).alias("fuel_total"),
                    efficiency.alias("fuel_efficiency")))


def production_activity_mismatch(daily_prod: DataFrame, usage: DataFrame) -> DataFrame:
    """Mine-days with tons but no active machine, or with active machines but no tons."""
    joined = (daily_prod.select("date", "mine_id", "total_production_daily")
              .join(usage.select("date", "mine_id", "readings", "active_readings"), ["date", "mine_id"], "full")
              .fillna({"readings": 0, "active_readings": 0}))
    tons = F.coalesce(F.col("total_production_daily") > 0, F.lit(False))
    active = F.col("active_readings") > 0
    issue = F.when(tons & ~active, F.lit("tons_without_activity")).when(~tons & active, F.lit("activity_without_tons"))
    return (joined.select("date", "mine_id", issue.alias("issue"), "total_production_daily", "readings", "active_readings")
            .where(F.col("issue").isNotNull()))


def mine_metrics(dpq: DataFrame, usage: DataFrame, weather: DataFrame) -> DataFrame:
    """The columns of :func:`pitwatch.operators.metrics.daily_metrics`, with each mine's own machines."""
    return (with_weather_impact(dpq, weather).join(usage, ["date", "mine_id"], "left")
            .select("date", "mine_id", "total_production_daily", "average_quality_grade",
                    _percent_active().alias("equipment_utilization"),
                    safe_ratio("fuel_total", "total_production_daily").alias("fuel_efficiency"),
                    "rainfall_mm", "weather_impact"))


def monthly_mine_report(clean: DataFrame, usage: DataFrame, weather: DataFrame, registry: DataFrame) -> DataFrame:
    """Production, grade, machine use, fuel and weather impact of each mine and month.

    Shares and fuel per ton are ratios of monthly sums.  Shift rows are summed to mine-days
    once, and every figure comes from those.
    """
    tons = F.coalesce(F.sum("tons_clamped"), F.lit(0)).cast("double")
    days = clean.groupBy("date", "mine_id").agg(
        tons.alias("total_production_daily"), F.sum("quality_grade").alias("grades"), F.count("quality_grade").alias("graded"))
    months = (with_weather_impact(days, weather).join(usage, ["date", "mine_id"], "left")
              .groupBy("mine_id", month_of("date").alias("month"))
              .agg(F.sum("total_production_daily").alias("total_tons"), F.count(F.lit(1)).alias("days"),
                   (F.sum("grades").cast("double") / F.nullif(F.sum("graded"), F.lit(0))).alias("avg_grade"),
                   *[F.sum(c).alias(c) for c in ("readings", "active_readings", "fuel_total", "weather_impact")],
                   F.count_if(F.col("rainfall_mm") > 0).alias("rainy_days")))
    return (months.join(registry.select("mine_id", "mine_name", "operational_status"), "mine_id", "left")
            .select("mine_id", "month", "mine_name", "operational_status", "total_tons", "days", "avg_grade",
                    _percent_active().alias("equipment_utilization"),
                    safe_ratio("fuel_total", "total_tons").alias("fuel_efficiency"), "rainy_days", "weather_impact"))


def downtime_production_loss(daily_prod: DataFrame, usage: DataFrame, weather: DataFrame) -> DataFrame:
    """Tons each mine lost to machines in maintenance or breakdown, apart from what rain cost.

    Per mine, a least-squares plane explains the day's tons by the share of readings that
    report downtime and by rainfall.  ``tons_per_full_downtime`` is what a day with every machine
    down loses at equal rain, and ``lost_tons`` that figure times the downtime of all days, 0 if
    production does not fall with downtime.  Both are null where downtime never varies, or
    only together with rain.  Days without readings are left out.
    """
    down, rain, tons = F.col("down"), F.col("rainfall_mm"), F.col("total_production_daily")
    days = (with_weather_impact(daily_prod.select("date", "mine_id", "total_production_daily"), weather)
            .join(usage, ["date", "mine_id"])
            .select("mine_id", "total_production_daily", "rainfall_mm", safe_ratio("down_readings", "readings").alias("down")))
    fitted = days.groupBy("mine_id").agg(
        F.count(F.lit(1)).alias("days"), F.sum(tons).alias("total_tons"), F.avg(down).alias("downtime_share"),
        F.var_pop(down).alias("dd"), F.var_pop(rain).alias("rr"), F.covar_pop(down, rain).alias("dr"),
        F.covar_pop(down, tons).alias("dt"), F.covar_pop(rain, tons).alias("rt"))
    # Downtime and production with the part that rain explains taken out of both.
    by_rain = F.when(F.col("rr") > 0, F.col("dr") / F.col("rr")).otherwise(F.lit(0.0))
    own = F.col("dd") - by_rain * F.col("dr")
    loss = F.when(own > 1e-9 * F.col("dd"), -(F.col("dt") - by_rain * F.col("rt")) / own)
    return (fitted.withColumn("tons_per_full_downtime", loss)
            .select("mine_id", "days", "total_tons", "downtime_share", "tons_per_full_downtime",
                    F.when(loss.isNotNull(), F.greatest(loss, F.lit(0.0)) * F.col("downtime_share") * F.col("days")).alias("lost_tons")))
