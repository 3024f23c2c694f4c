"""Operators over the metrics table: validation, current rows, merges, comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwatch.sinks.schemas import METRICS_TABLE

METRIC_COLUMNS = ("total_production_daily", "average_quality_grade", "equipment_utilization",
                  "fuel_efficiency", "rainfall_mm")
KEY = ["date", "mine_id"]


def metric_loads_validation(loads: DataFrame) -> DataFrame:
    """Each (load_id, date, mine_id, rule) broken at least once, with its row count."""
    checks = [
        ("negative_production", F.col("total_production_daily") < 0),
        ("utilization_range", (F.col("equipment_utilization") < 0) | (F.col("equipment_utilization") > 100)),
        ("negative_rainfall", F.col("rainfall_mm") < 0),
        ("negative_fuel_efficiency", F.col("fuel_efficiency") < 0),
    ]
    broken = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks]),
                      lambda x: x.isNotNull())
    row_rules = (loads.select("load_id", "date", "mine_id", F.explode(broken).alias("rule"))
                 .groupBy("load_id", "date", "mine_id", "rule")
                 .agg(F.count(F.lit(1)).alias("occurrences")))
    repeated = (loads.groupBy("load_id", "date", "mine_id")
                .agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select("load_id", "date", "mine_id", F.lit("repeated_in_load").alias("rule"),
                        "occurrences"))
    return row_rules.unionByName(repeated)


def current_metrics(loads: DataFrame) -> DataFrame:
    """Per mine-day, the row of the latest load (ties to the greater load_id)."""
    cols = [c for c in METRICS_TABLE.fieldNames() if c not in KEY]
    latest = F.max(F.struct("loaded_at", "load_id", *[c for c in cols if c not in ("loaded_at", "load_id")]))
    return (loads.groupBy(*KEY).agg(latest.alias("w"))
            .select(*[F.col(f"w.{c}").alias(c) if c not in KEY else F.col(c)
                      for c in METRICS_TABLE.fieldNames()]))


def stamped(metrics: DataFrame, load_id: int, loaded_at: str) -> DataFrame:
    """Mine-day metrics as rows of the metrics table for one load."""
    return metrics.select(F.lit(load_id).cast("bigint").alias("load_id"),
                          F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
                          *KEY, *METRIC_COLUMNS)


def keyed_replace(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Each update row replaces the stored row of its key whole, or is inserted."""
    return (current.join(updates.select(*KEY), KEY, "left_anti")
            .unionByName(updates.select(*METRICS_TABLE.fieldNames())))


def _differs(a: F.Column, b: F.Column, rel: float = 1e-9) -> F.Column:
    both = a.isNotNull() & b.isNotNull()
    scale = F.greatest(F.abs(a), F.abs(b))
    return (F.when(both, F.abs(a - b) > F.lit(rel) * scale)
            .otherwise(a.isNull() != b.isNull()))


def metrics_reconcile(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Keys missing on one side, or whose metrics differ by more than 1e-9 relative."""
    n = new.select(*KEY, *[F.col(c).alias(f"n_{c}") for c in METRIC_COLUMNS], F.lit(True).alias("_n"))
    s = stored.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in METRIC_COLUMNS], F.lit(True).alias("_s"))
    j = n.join(s, KEY, "full_outer")
    changed = sum((_differs(F.col(f"n_{c}"), F.col(f"s_{c}")).cast("int") for c in METRIC_COLUMNS),
                  F.lit(0))
    status = (F.when(F.col("_s").isNull(), F.lit("only_new"))
              .when(F.col("_n").isNull(), F.lit("only_stored"))
              .when(F.col("_changed") > 0, F.lit("changed")))
    return (j.withColumn("_changed", changed)
            .select(*KEY, status.alias("status"),
                    F.col("s_total_production_daily").alias("stored_production"),
                    F.col("n_total_production_daily").alias("new_production"),
                    F.when(status == "changed", F.col("_changed")).otherwise(F.lit(0))
                    .cast("int").alias("changed_columns"))
            .where(F.col("status").isNotNull()))


def stage_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """One (stage, rows) row per named DataFrame, 0 for an empty one."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows")
             for name, df in stages.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
