"""Weather operators over the flattened payload rows of one site.

Weather has at most one row per calendar day after :func:`weather_daily`, so
the per-date tables here stay small whatever the volume of the other inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwatch.sources.weather import STATUS_OK, payload_elements, with_payload_status


def weather_daily(flat: DataFrame) -> DataFrame:
    """Per date, the row of the latest fetch (ties to the greater payload_id), taken whole."""
    latest = F.max(F.struct("fetched_at", "payload_id", "temperature_2m_mean", "precipitation_sum"))
    return (flat.groupBy("date").agg(latest.alias("w"))
            .select("date", F.col("w.temperature_2m_mean").alias("temperature_2m_mean"),
                    F.col("w.precipitation_sum").alias("precipitation_sum")))


def weather_winners(flat: DataFrame) -> DataFrame:
    """(date, payload_id) of the fetch that :func:`weather_daily` keeps."""
    latest = F.max(F.struct("fetched_at", "payload_id"))
    return flat.groupBy("date").agg(latest.alias("w")).select(
        "date", F.col("w.payload_id").alias("payload_id"))


def weather_payload_audit(payloads: DataFrame, flat: DataFrame) -> DataFrame:
    """Usability of each stored payload and the days it gave and won."""
    status = with_payload_status(payloads)
    elements = payload_elements(status)
    kept = (elements.groupBy("payload_id")
            .agg(F.count_distinct(F.when(F.col("date").isNotNull(), F.col("date"))).alias("days_kept"),
                 F.count_if(F.col("date").isNull()).alias("days_bad_date")))
    won = weather_winners(flat).groupBy("payload_id").agg(F.count(F.lit(1)).alias("days_won"))
    zero = F.lit(0).cast("bigint")
    return (status.select("payload_id", "fetched_at", "status")
            .join(kept, "payload_id", "left").join(won, "payload_id", "left")
            .select("payload_id", "fetched_at", "status",
                    F.when(F.col("status") == STATUS_OK, F.coalesce("days_kept", zero)).otherwise(zero)
                    .alias("days_kept"),
                    F.when(F.col("status") == STATUS_OK, F.coalesce("days_bad_date", zero)).otherwise(zero)
                    .alias("days_bad_date"),
                    F.coalesce("days_won", zero).alias("days_won")))


def weather_daily_range(daily: DataFrame, current: DataFrame, start_date: str = "2025-05-12") -> DataFrame:
    """Daily weather from ``start_date`` through the latest production date."""
    end = current.select(F.max("date")).scalar()
    return (daily.where((F.col("date") >= F.lit(start_date).cast("date")) & (F.col("date") <= end))
            .select("date", "temperature_2m_mean", "precipitation_sum"))


def weather_gap_days(current: DataFrame, daily: DataFrame) -> DataFrame:
    """Production dates whose rainfall is unknown and so counted as dry."""
    dates = current.select("date").distinct()
    joined = dates.join(daily.select("date", "precipitation_sum", F.lit(True).alias("_has")),
                        "date", "left")
    reason = (F.when(F.col("_has").isNull(), F.lit("no_weather"))
              .when(F.col("precipitation_sum").isNull(), F.lit("null_precipitation")))
    return joined.select("date", reason.alias("reason")).where(F.col("reason").isNotNull())


def weather_payload_fetch_gaps(current: DataFrame, payloads: DataFrame, flat: DataFrame) -> DataFrame:
    """Production dates that no stored fetch gave, with the latest fetch that had asked for them.

    Fetches are spread over the days that they asked for, so dates are joined by equality.
    """
    gaps = current.select("date").distinct().join(flat.select("date"), "date", "left_anti")
    first, last = F.try_to_date("start_date"), F.try_to_date("end_date")
    asked = (payloads.dropDuplicates(["payload_id"]).where(first <= last)
             .select("payload_id", F.explode(F.sequence(first, last)).alias("date"))
             .join(with_payload_status(payloads).select("payload_id", "fetched_at", "status"), "payload_id"))
    latest = F.max(F.struct("fetched_at", "payload_id", "status"))
    fetches = asked.groupBy("date").agg(F.count(F.lit(1)).alias("fetches"), latest.alias("f"))
    return gaps.join(fetches, "date", "left").select(
        "date", F.coalesce("fetches", F.lit(0)).cast("bigint").alias("fetches"), "f.payload_id", "f.fetched_at", "f.status")


def weather_revision_diff(flat: DataFrame, daily: DataFrame) -> DataFrame:
    """Dates whose rainfall differs between fetches, with the kept value."""
    per_value = (flat.groupBy("date", "precipitation_sum")
                 .agg(F.count(F.lit(1)).alias("n")))
    per_date = (per_value.groupBy("date")
                .agg(F.sum("n").cast("bigint").alias("payloads"),
                     F.count(F.lit(1)).alias("versions"),
                     F.min("precipitation_sum").alias("min_precip"),
                     F.max("precipitation_sum").alias("max_precip"))
                .where(F.col("versions") > 1))
    return per_date.join(daily.select("date", F.col("precipitation_sum").alias("final_precip")),
                         "date", "left")


def rain_spells(daily: DataFrame) -> DataFrame:
    """Maximal runs of consecutive rainy calendar days.

    Consecutive dates share ``date - row_number``; the window runs over the
    rainy days of one site, at most one row per calendar day.
    """
    rainy = daily.where(F.col("precipitation_sum") > 0).select("date", "precipitation_sum")
    w = Window.orderBy("date")
    grouped = rainy.withColumn("_grp", F.date_sub("date", F.row_number().over(w).cast("int")))
    return (grouped.groupBy("_grp")
            .agg(F.min("date").alias("spell_start"), F.max("date").alias("spell_end"),
                 F.count(F.lit(1)).alias("days"), F.sum("precipitation_sum").alias("total_mm"))
            .select("spell_start", "spell_end", "days", "total_mm"))
