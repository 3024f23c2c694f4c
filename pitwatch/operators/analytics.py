"""Production reports over clean shift rows and daily mine totals.

Mine-day tables hold one row per (date, mine_id); windows partitioned by
mine (or by date) are therefore bounded by the calendar, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwatch.functions.columns import month_of, plain_mean, tidy_status

TONS = "decimal(20,2)"


def monthly_production_by_mine(clean: DataFrame, daily_prod: DataFrame) -> DataFrame:
    tons = (daily_prod.groupBy("mine_id", month_of("date").alias("month"))
            .agg(F.sum("total_production_daily").alias("total_tons"),
                 F.count(F.lit(1)).alias("days")))
    grade = (clean.groupBy("mine_id", month_of("date").alias("month"))
             .agg(plain_mean("quality_grade").alias("avg_grade")))
    return (tons.join(grade, ["mine_id", "month"], "left")
            .select("mine_id", "month", "total_tons", "days",
                    (F.col("total_tons") / F.col("days")).alias("avg_daily_tons"), "avg_grade"))


def tidy_registry(mines: DataFrame) -> DataFrame:
    """Registry rows with status trimmed and capitalised; text fields untouched."""
    return mines.select("mine_id", "mine_code", "mine_name", "location",
                        tidy_status("operational_status").alias("operational_status"))


def production_by_mine_status(daily_prod: DataFrame, registry: DataFrame) -> DataFrame:
    reg = registry.select("mine_id", F.col("operational_status").alias("_status"),
                          F.lit(True).alias("_known"))
    status = (F.when(F.col("_known").isNull(), F.lit("unregistered"))
              .when(F.col("_status").isNull(), F.lit("unknown"))
              .otherwise(F.col("_status")))
    return (daily_prod.join(reg, "mine_id", "left")
            .groupBy(status.alias("operational_status"), month_of("date").alias("month"))
            .agg(F.count_distinct("mine_id").alias("mines"),
                 F.sum("total_production_daily").alias("total_tons")))


def production_rollup_cube(clean: DataFrame) -> DataFrame:
    """Tonnage by (month, mine, shift) with subtotals and a grand total."""
    gid = F.grouping_id()
    level = (F.when(gid == 0, 3).when(gid == 1, 2).when(gid == 3, 1).otherwise(0)).cast("int")
    return (clean.rollup(month_of("date").alias("month"), "mine_id", "shift")
            .agg(F.coalesce(F.sum("tons_clamped"), F.lit(0)).cast(TONS).alias("tons"),
                 F.count(F.lit(1)).alias("shifts"), level.alias("level"))
            .select("level", "month", "mine_id", "shift", "tons", "shifts"))


def shift_comparison(clean: DataFrame) -> DataFrame:
    day = F.col("shift") == "Day"
    night = F.col("shift") == "Night"

    def tons(cond):
        return F.when(F.count_if(cond) > 0,
                      F.coalesce(F.sum(F.when(cond, F.col("tons_clamped"))), F.lit(0))).cast(TONS)

    def grade(cond):
        return plain_mean(F.when(cond, F.col("quality_grade")))

    return (clean.groupBy("mine_id", month_of("date").alias("month"))
            .agg(F.count_if(day).alias("day_shifts"), F.count_if(night).alias("night_shifts"),
                 tons(day).alias("day_tons"), tons(night).alias("night_tons"),
                 grade(day).alias("day_grade"), grade(night).alias("night_grade")))


def mine_daily_rank(daily_prod: DataFrame) -> DataFrame:
    w = Window.partitionBy("date").orderBy(F.col("total_production_daily").desc())
    return daily_prod.select(
        "date", "mine_id", "total_production_daily",
        F.rank().over(w).cast("int").alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("date")).alias("mines_that_day"))


def tonnage_weighted_grade(clean: DataFrame) -> DataFrame:
    weighted = F.col("quality_grade").isNotNull() & (F.col("tons_clamped") > 0)
    num = F.sum(F.when(weighted, F.col("tons_clamped") * F.col("quality_grade")))
    den = F.sum(F.when(weighted, F.col("tons_clamped")))
    return (clean.groupBy("mine_id", month_of("date").alias("month"))
            .agg((num.cast("double") / den.cast("double")).alias("weighted_grade"),
                 plain_mean("quality_grade").alias("plain_grade")))


def rain_vs_dry_production(daily_prod: DataFrame, rainfall: DataFrame) -> DataFrame:
    rainy = F.col("rainfall_mm") > 0
    tons = F.col("total_production_daily")
    return (daily_prod.join(rainfall, ["date", "mine_id"])
            .groupBy("mine_id")
            .agg(F.count_if(rainy).alias("rainy_days"), F.count_if(~rainy).alias("dry_days"),
                 F.avg(F.when(rainy, tons)).alias("rainy_mean"),
                 F.avg(F.when(~rainy, tons)).alias("dry_mean"))
            .withColumn("difference", F.col("rainy_mean") - F.col("dry_mean")))


def rain_lag_production(daily_prod: DataFrame, weather: DataFrame) -> DataFrame:
    prev = weather.select(F.date_add("date", 1).alias("date"),
                          (F.col("precipitation_sum") > 0).alias("_rain_before"))
    after = F.coalesce(F.col("_rain_before"), F.lit(False))
    tons = F.col("total_production_daily")
    return (daily_prod.join(prev, "date", "left")
            .groupBy("mine_id")
            .agg(F.count_if(after).alias("after_rain_days"), F.count_if(~after).alias("other_days"),
                 F.avg(F.when(after, tons)).alias("after_rain_mean"),
                 F.avg(F.when(~after, tons)).alias("other_mean")))


def production_zscore_anomaly(daily_prod: DataFrame, threshold: float = 3.0) -> DataFrame:
    stats = (daily_prod.groupBy("mine_id")
             .agg(F.avg("total_production_daily").alias("_mean"),
                  F.stddev_pop("total_production_daily").alias("_sd")))
    z = (F.col("total_production_daily") - F.col("_mean")) / F.col("_sd")
    return (daily_prod.join(stats, "mine_id").where(F.col("_sd") > 0)
            .select("date", "mine_id", "total_production_daily", z.alias("z"))
            .where(F.abs(F.col("z")) > threshold))


def cumulative_production_ytd(daily_prod: DataFrame) -> DataFrame:
    w = (Window.partitionBy("mine_id", F.year("date")).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily_prod.select("date", "mine_id", "total_production_daily",
                             F.sum("total_production_daily").over(w).alias("cumulative_tons"))


def mine_production_share(daily_prod: DataFrame) -> DataFrame:
    monthly = (daily_prod.groupBy(month_of("date").alias("month"), "mine_id")
               .agg(F.sum("total_production_daily").alias("tons")))
    total = F.sum("tons").over(Window.partitionBy("month"))
    return monthly.select("month", "mine_id", "tons",
                          F.when(total != 0, F.col("tons") / total).alias("share"))


def production_month_over_month(monthly: DataFrame) -> DataFrame:
    prev = monthly.select(
        "mine_id",
        F.date_format(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1), "yyyy-MM").alias("month"),
        F.col("total_tons").alias("prev_tons"))
    change = F.when(F.col("prev_tons").isNotNull() & (F.col("prev_tons") != 0),
                    (F.col("total_tons") - F.col("prev_tons")) / F.col("prev_tons") * 100.0)
    return (monthly.select("mine_id", "month", "total_tons")
            .join(prev, ["mine_id", "month"], "left")
            .select("mine_id", "month", "total_tons", "prev_tons", change.alias("change_pct")))
