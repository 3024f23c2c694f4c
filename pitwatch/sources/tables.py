"""Readers for the landed tables, one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = ("mines", "dump_statements", "equipment_sensors", "weather_payloads", "metric_loads",
                 "machine_assignments", "export_files", "sensor_files")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The landed table ``name`` below ``base_dir``; a missing path raises."""
    return spark.read.parquet(table_path(base_dir, name))
