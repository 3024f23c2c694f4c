"""Stored daily-weather responses -> daily rows.

Each payload row holds the JSON body of one fetch.  A body is usable only if
the fetch succeeded and its ``daily`` object holds three arrays of equal
length (``time``, ``temperature_2m_mean``, ``precipitation_sum``); elements
are paired by position.  Parsing uses Spark's variant functions, so broken
JSON gives null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUS_OK = "ok"


def with_payload_status(payloads: DataFrame) -> DataFrame:
    """Payloads (each payload_id once) with ``status`` and the three arrays."""
    body = F.col("body")
    v = F.try_parse_json(body)
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    times = F.try_variant_get(v, "$.daily.time", "array<string>")
    temps = F.try_variant_get(v, "$.daily.temperature_2m_mean", "array<double>")
    precs = F.try_variant_get(v, "$.daily.precipitation_sum", "array<double>")
    return (payloads
            .dropDuplicates(["payload_id"])
            .select("payload_id", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                    "http_status", is_object.alias("_is_object"),
                    times.alias("times"), temps.alias("temps"), precs.alias("precs"))
            .withColumn("status",
                        F.when(F.col("http_status") != 200, F.lit("http_error"))
                        .when(~F.col("_is_object"), F.lit("not_json"))
                        .when(F.col("times").isNull() | F.col("temps").isNull()
                              | F.col("precs").isNull(), F.lit("no_daily"))
                        .when((F.size("times") != F.size("temps"))
                              | (F.size("times") != F.size("precs")), F.lit("unequal_lengths"))
                        .otherwise(F.lit(STATUS_OK)))
            .drop("_is_object"))


def payload_elements(with_status: DataFrame) -> DataFrame:
    """One row per array element of the usable payloads, date parsed or null."""
    ok = with_status.where(F.col("status") == STATUS_OK)
    exploded = ok.select("payload_id", "fetched_at", "temps", "precs",
                         F.posexplode("times").alias("pos", "time"))
    date = F.when(F.col("time").rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_date("time", "yyyy-MM-dd"))
    return exploded.select(
        "payload_id", "fetched_at", date.alias("date"),
        F.try_element_at("temps", F.col("pos") + 1).alias("temperature_2m_mean"),
        F.try_element_at("precs", F.col("pos") + 1).alias("precipitation_sum"))


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """Daily rows of usable payloads, one per (payload_id, date).

    Elements with an invalid date are dropped alone; null values stay null.
    """
    return (payload_elements(with_payload_status(payloads))
            .where(F.col("date").isNotNull())
            .dropDuplicates(["payload_id", "date"])
            .select("payload_id", "fetched_at", "date", "temperature_2m_mean", "precipitation_sum"))
