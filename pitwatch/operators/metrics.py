"""Mine-day metrics: rainfall, rolling production, weather impact, fuel efficiency.

Two result shapes are built:

* :func:`daily_metrics` -- one row per (date, mine_id).  Readings carry no
  mine, so utilization and fuel efficiency are fleet-wide for the date, and
  the trailing mean runs over each mine's own reported dates.
* :func:`daily_metrics_detail` -- the detail shape kept for comparison with
  loads made in that shape: every mine-day fanned out by date-only joins to each machine-day and each
  machine x mine fuel pair of that date, with a three-row trailing mean over
  the whole sorted result.  Its rows grow with the square of a date's mines and
  machines, so tables keep their parts (:func:`detail_days` and the machine-days),
  from which :func:`fan_out` makes the rows.

Per-date tables (fleet totals, weather) hold at most one row per calendar day;
joins against them are left to AQE, which broadcasts them once their runtime
size is known to be small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from pitwatch.functions.columns import safe_ratio

# First day the detail shape takes rainfall from; earlier days count as dry.
DETAIL_WEATHER_START = "2025-05-12"
# A task that fans out a date gets about this many rows of either side at once.
FANOUT_SIDE = 400


def _known_rain(weather_start: str | None) -> Column:
    """Rain in mm; 0 where unknown or before ``weather_start``."""
    rain = F.col("precipitation_sum")
    if weather_start is not None:
        rain = F.when(F.col("date") >= F.lit(weather_start).cast("date"), rain)
    return F.coalesce(rain, F.lit(0.0))


def rainfall_by_date(daily_prod: DataFrame, weather: DataFrame,
                     weather_start: str | None = None) -> DataFrame:
    """Rainfall of the site attached to every mine-day; unknown rain is 0 mm."""
    return (daily_prod.select("date", "mine_id")
            .join(weather.select("date", "precipitation_sum"), "date", "left")
            .select("date", "mine_id", _known_rain(weather_start).alias("rainfall_mm")))


def _trailing_rows(rows: int) -> WindowSpec:
    return Window.partitionBy("mine_id").orderBy("date").rowsBetween(-(rows - 1), Window.currentRow)


def rolling_production_mine(daily_prod: DataFrame, rows: int = 3) -> DataFrame:
    """Mean of production over each row and up to ``rows - 1`` earlier reported dates.

    The window is partitioned by mine, whose rows are bounded by the number
    of calendar days it reported.
    """
    mean = F.avg("total_production_daily").over(_trailing_rows(rows))
    return daily_prod.select("date", "mine_id", "total_production_daily", mean.alias("rolling_mean_3"))


def weather_impact_mine(rolling: DataFrame, rainfall: DataFrame) -> DataFrame:
    """Production minus its trailing mean on rainy mine-days, else 0."""
    return (rolling.join(rainfall, ["date", "mine_id"])
            .select("date", "mine_id", "rainfall_mm", _rain_gated_deviation().alias("weather_impact")))


def _rain_gated_deviation() -> Column:
    return F.when(F.col("rainfall_mm") > 0,
                  F.col("total_production_daily") - F.col("rolling_mean_3")).otherwise(F.lit(0.0))


def fuel_efficiency_pairs(fuel: DataFrame, daily_prod: DataFrame) -> DataFrame:
    """Each machine-day's fuel over each mine-day's tonnage on the same date."""
    return (fuel.join(daily_prod.select("date", "mine_id", "total_production_daily"), "date")
            .select("date", "equipment_id", "mine_id",
                    safe_ratio("fuel_total", "total_production_daily").alias("fuel_efficiency")))


def tons_per_date(daily_prod: DataFrame) -> DataFrame:
    return daily_prod.groupBy("date").agg(F.sum("total_production_daily").alias("tons_total"))


def fuel_efficiency_fleet(fleet: DataFrame, daily_prod: DataFrame) -> DataFrame:
    """Fleet fuel per ton of clamped production, for dates with both."""
    return (fleet.select("date", "fuel_total").join(tons_per_date(daily_prod), "date")
            .select("date", "fuel_total", "tons_total",
                    safe_ratio("fuel_total", "tons_total").alias("fuel_efficiency")))


def with_weather_impact(mine_days: DataFrame, weather: DataFrame, weather_start: str | None = None) -> DataFrame:
    """``mine_days`` with ``rainfall_mm`` and ``weather_impact``.

    The trailing mean is a window over the mine's days, which the calendar bounds, so
    production is read once.
    """
    mean = F.avg("total_production_daily").over(_trailing_rows(3))
    return (mine_days.withColumn("rolling_mean_3", mean)
            .join(weather.select("date", "precipitation_sum"), "date", "left")
            .withColumn("rainfall_mm", _known_rain(weather_start))
            .withColumn("weather_impact", _rain_gated_deviation())
            .drop("rolling_mean_3", "precipitation_sum"))


def daily_metrics(dpq: DataFrame, fleet: DataFrame, weather: DataFrame,
                  weather_start: str | None = None) -> DataFrame:
    """One row per (date, mine_id) with every metric of the job.

    ``dpq`` holds production and quality per mine-day and ``fleet`` the
    fleet totals per date (:func:`pitwatch.operators.sensors.fleet_daily_utilization`).
    The date's tons are a window over ``dpq``, bounded by the number of mines.
    """
    tons_total = F.sum("total_production_daily").over(Window.partitionBy("date"))
    return (with_weather_impact(dpq, weather, weather_start)
            .withColumn("tons_total", tons_total)
            .join(fleet.select("date", "equipment_utilization", "fuel_total"), "date", "left")
            .select("date", "mine_id", "total_production_daily", "average_quality_grade",
                    "equipment_utilization", safe_ratio("fuel_total", "tons_total").alias("fuel_efficiency"),
                    "rainfall_mm", "weather_impact"))


def detail_days(dpq: DataFrame, machines: DataFrame, weather: DataFrame,
                weather_start: str = DETAIL_WEATHER_START) -> DataFrame:
    """Mine-days with what the detail rows made from them share.

    In the detail shape, rows are ordered by (date, mine_id, equipment_id,
    fuel_efficiency), nulls last, and the impact compares production with its
    mean over the row and the two rows before it in that order.  All rows of one
    (date, mine_id) block share the block's production T, so only a block's
    first two rows can see other values (``first_impact`` and
    ``second_impact``); every later row's mean is T itself.  The two values
    before each block are found with a window inside its date, over its mines,
    plus a window over a per-date summary (at most one row per calendar day).
    """
    n_machines = F.coalesce("n_machines", F.lit(0))
    w_mines = Window.partitionBy("date")
    pairs = n_machines * F.count(F.lit(1)).over(w_mines)
    blocks = (dpq.join(machines.groupBy("date").agg(F.count(F.lit(1)).alias("n_machines")), "date", "left")
              .join(weather.select("date", "precipitation_sum"), "date", "left")
              .withColumn("rainfall_mm", _known_rain(weather_start))
              .withColumn("block_rows", F.greatest(n_machines * pairs, F.lit(1)))
              .drop("precipitation_sum", "n_machines"))

    # Values of the last two rows before each block inside its own date.
    t = F.col("total_production_daily")
    w_date = Window.partitionBy("date").orderBy("mine_id")
    in_date = (blocks
               .withColumn("_pos", F.row_number().over(w_date))
               .withColumn("_t1", F.lag(t, 1).over(w_date))
               .withColumn("_r1", F.lag("block_rows", 1).over(w_date))
               .withColumn("_t2", F.lag(t, 2).over(w_date)))
    # Last two row values of each date: (s1 = last, s2 = the one before or null).
    w_desc = Window.partitionBy("date").orderBy(F.col("mine_id").desc())
    tails = (blocks.withColumn("_k", F.row_number().over(w_desc)).where(F.col("_k") <= 2)
             .groupBy("date")
             .agg(F.max(F.when(F.col("_k") == 1, t)).alias("s1"),
                  F.max(F.when(F.col("_k") == 1, F.col("block_rows"))).alias("r1"),
                  F.max(F.when(F.col("_k") == 2, t)).alias("s1b"))
             .select("date", "s1", F.when(F.col("r1") >= 2, F.col("s1")).otherwise(F.col("s1b"))
                     .alias("s2")))
    # The two row values before each date: a window over one row per date.
    w_dates = Window.orderBy("date")
    before = (tails
              .withColumn("p1", F.lag("s1", 1).over(w_dates))
              .withColumn("p2", F.coalesce(F.lag("s2", 1).over(w_dates), F.lag("s1", 2).over(w_dates)))
              .select("date", "p1", "p2"))
    heads = in_date.join(before, "date", "left")
    first_in_date = F.col("_pos") == 1
    pred1 = F.when(first_in_date, F.col("p1")).otherwise(F.col("_t1"))
    pred2 = (F.when(first_in_date, F.col("p2"))
             .when(F.col("_r1") >= 2, F.col("_t1"))
             .when(F.col("_pos") >= 3, F.col("_t2"))
             .otherwise(F.col("p1")))
    n0 = 1 + pred1.isNotNull().cast("int") + pred2.isNotNull().cast("int")
    mean0 = (t + F.coalesce(pred1, F.lit(0.0)) + F.coalesce(pred2, F.lit(0.0))) / n0
    mean1 = (t * 2 + F.coalesce(pred1, F.lit(0.0))) / (2 + pred1.isNotNull().cast("int"))
    rainy = lambda value: F.when(F.col("rainfall_mm") > 0, value).otherwise(F.lit(0.0))
    return heads.select("date", "mine_id", "total_production_daily", "average_quality_grade", "rainfall_mm",
                        rainy(t - mean0).alias("first_impact"), rainy(t - mean1).alias("second_impact"))


def fan_out(days: DataFrame, machines: DataFrame, keys: tuple[str, ...] = ("date",),
            partitions: int | None = None) -> DataFrame:
    """Detail rows from their parts: every mine-day with every machine-day and every fuel pair of its date.

    ``days`` comes from :func:`detail_days`, ``machines`` has date, equipment_id,
    equipment_utilization and fuel_total; a mine-day without machines gives one row.  Both sides
    of the join are dealt over a grid whose size grows with the date's mines and machines, so a
    date with many of them is spread over tasks, whether or not Spark can broadcast a side.
    ``keys`` tell apart what is fanned out on its own, such as the dates of several runs.
    """
    dates = (machines.groupBy(*keys).agg(F.count(F.lit(1)).alias("_machines"), F.min("equipment_id").alias("_first"))
             .join(days.groupBy(*keys).agg(F.count(F.lit(1)).alias("_mines")), list(keys))
             .select(*keys, "_first", F.ceil(F.col("_machines") * F.col("_mines") / F.lit(FANOUT_SIDE)).cast("int").alias("_side")))
    everywhere = F.explode(F.sequence(F.lit(0), F.col("_side") - 1))
    of_machine = F.pmod(F.xxhash64("equipment_id"), F.col("_side")).cast("int")
    spread = days.join(dates.select(*keys, "_side"), list(keys)).withColumn("_cell", everywhere)
    placed = machines.join(dates, list(keys)).withColumn("_cell", of_machine)
    cell = [*keys, "_cell"]

    pairs = (
        placed.select(*cell, "_side", F.col("equipment_id").alias("_machine"), "fuel_total")
        .join(spread.select(*cell, F.col("mine_id").alias("_mine"), "total_production_daily"), cell)
        .select(*cell, "_side", "_machine", "_mine", safe_ratio("fuel_total", "total_production_daily").alias("fuel_efficiency")))
    # Spark keeps the two least pairs of each task before it compares them across tasks.
    in_order = Window.partitionBy(*keys).orderBy(F.col("fuel_efficiency").asc_nulls_last(), "_machine", "_mine")
    least = pairs.withColumn("_rank", F.row_number().over(in_order)).where(F.col("_rank") <= 2)
    ranked = pairs.join(least.select(*cell, "_machine", "_mine", "_rank"), [*cell, "_machine", "_mine"], "left")
    columns = ranked.select(*keys, F.col("_cell").alias("_column"), "_rank", "fuel_efficiency", everywhere.alias("_row"))

    rows = (spread.join(placed.select(*cell, "equipment_id", "equipment_utilization", (F.col("equipment_id") == F.col("_first")).alias("_leads")), cell)
            .withColumnRenamed("_cell", "_row").withColumn("_column", everywhere))
    grid = [*keys, "_row", "_column"]
    parts = partitions or int(days.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    impact = (F.when(F.col("_leads") & (F.col("_rank") == 1), F.col("first_impact"))
              .when(F.col("_leads") & (F.col("_rank") == 2), F.col("second_impact")).otherwise(F.lit(0.0)))
    shape = ["mine_id", "total_production_daily", "average_quality_grade", "equipment_id", "equipment_utilization", "fuel_efficiency", "rainfall_mm"]
    # Hashing the short columns of the grid is cheaper than sorting both sides.
    fanned = rows.repartition(parts, *grid).join(columns.hint("shuffle_hash"), grid).select(*keys, *shape, impact.alias("weather_impact"))
    alone = days.join(dates, list(keys), "left_anti").select(
        *keys, *shape[:3], F.lit(None).cast("string").alias("equipment_id"), F.lit(None).cast("double").alias("equipment_utilization"),
        F.lit(None).cast("double").alias("fuel_efficiency"), "rainfall_mm", F.col("first_impact").alias("weather_impact"))
    return fanned.unionByName(alone)
