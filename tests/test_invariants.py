"""Invariants of the results and properties of the physical plans."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwatch.operators import metrics as metric_ops
from pitwatch.operators import sensors as S
from pitwatch.plans.inputs import Inputs
from pitwatch.sources.sql_dump import parse_production_inserts

from row_checks import data_dir


def test_utilization_is_a_percentage(spark):
    i = Inputs(spark, data_dir("odd"))
    util = S.equipment_utilization(i.machine_stats)
    assert util.where((F.col("equipment_utilization") < 0) | (F.col("equipment_utilization") > 100)).count() == 0
    fleet = i.fleet
    assert fleet.where((F.col("equipment_utilization") < 0) | (F.col("equipment_utilization") > 100)).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(df) -> list[str]:
    plan = _plan(df)
    return [part.split(", ")[0].split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]


def test_sensor_scan_reads_only_needed_columns(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    schemas = _read_schemas(i.fleet)
    assert schemas and all("received_at" not in s for s in schemas)
    hourly = _read_schemas(S.utilization_hourly_profile(i.readings))
    assert hourly and all("fuel_consumption" not in s and "received_at" not in s for s in hourly)


SHIFT_TEXT = st.sampled_from(["Day", "Night", "day", "NIGHT", "Night ", " Day"])
TONS = st.one_of(st.none(), st.decimals(min_value=Decimal("-999.99"), max_value=Decimal("9999.99"), places=2))
GRADE = st.one_of(st.none(), st.decimals(min_value=Decimal("0.0"), max_value=Decimal("9.9"), places=1))
RECORD = st.tuples(st.dates(dt.date(2025, 1, 1), dt.date(2026, 12, 31)), st.integers(1, 10 ** 6),
                   SHIFT_TEXT, TONS, GRADE)


def _sql(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, (str, dt.date)):
        return "'" + str(v).replace("'", "''") + "'"
    return str(v)


@settings(max_examples=8, deadline=None)
@given(st.lists(RECORD, min_size=1, max_size=25), st.randoms(use_true_random=False))
def test_dump_round_trip(spark, records, rnd):
    """Rows rendered as export statements in varied layouts parse back exactly.

    The statements are made up for the test: random column order, an extra
    log_id column, backticks, keyword case, multi-row inserts and tuples
    broken over lines.
    """
    statements = []
    i = 0
    while i < len(records):
        chunk = records[i:i + rnd.randint(1, 4)]
        i += len(chunk)
        cols = ["date", "mine_id", "shift", "tons_extracted", "quality_grade"]
        if rnd.random() < 0.5:
            cols = ["log_id"] + cols
        rnd.shuffle(cols)
        table = rnd.choice(["production_logs", "`production_logs`"])
        kw = rnd.choice([("INSERT INTO", "VALUES"), ("insert into", "values"), ("Insert Into", "Values")])
        sep = rnd.choice([", ", ",\n", ",\n  "])
        tuples = []
        for n, (d, mine, shift, tons, grade) in enumerate(chunk):
            row = {"date": d, "mine_id": mine, "shift": shift, "tons_extracted": tons,
                   "quality_grade": grade, "log_id": n}
            tuples.append("(" + sep.join(_sql(row[c]) for c in cols) + ")")
        statements.append(f"{kw[0]} {table} ({', '.join(cols)}) {kw[1]} " + ",\n".join(tuples) + ";")
    rows = [(f"f{k}.sql", dt.datetime(2025, 1, 1), k + 1, s) for k, s in enumerate(statements)]
    df = spark.createDataFrame(rows, "file_name string, exported_at timestamp_ntz, stmt_no bigint, statement string")
    got = [(r.date, r.mine_id, r.shift, r.tons_extracted, r.quality_grade)
           for r in parse_production_inserts(df).collect()]
    assert Counter(got) == Counter(records)


def test_mine_day_metrics_parse_the_exports_once(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    plan = i.daily_metrics._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("statement#") and plan.count("Relation [file_name") == 1


def test_sensor_lines_are_not_sorted(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    for df in (i.sensor_lines, i.machine_stats):
        plan = _plan(df)
        assert "HashAggregate" in plan and "Sort" not in plan


def test_large_date_is_fanned_out_by_many_tasks(spark, monkeypatch):
    """With many machines a date's rows come from all tasks, though no side is broadcast."""
    monkeypatch.setattr(metric_ops, "FANOUT_SIDE", 10)
    day, joins = dt.date(2025, 6, 1), {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    mines = spark.createDataFrame([(day, m, 10.0 * m, 4.0, 1.0, 5.0 + m, 7.0 + m) for m in range(3)], "date date, mine_id long, "
                                  "total_production_daily double, average_quality_grade double, rainfall_mm double, first_impact double, second_impact double")
    machines = [(day, f"M{k:02}", 50.0, k) for k in range(40)]
    for name, value in joins.items():
        spark.conf.set(name, value)
    try:
        rows = metric_ops.fan_out(mines, spark.createDataFrame(machines, "date date, equipment_id string, equipment_utilization double, fuel_total long"))
        got = rows.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for name in joins:
            spark.conf.unset(name)
    assert len(got) == (3 * 40) ** 2 and max(Counter(r.task for r in got).values()) < len(got) / 3
    ratios = sorted([k / (10.0 * m) if m else math.inf for k in range(40) for m in range(3)])
    for m in range(3):
        block = sorted((r.equipment_id, math.inf if r.fuel_efficiency is None else r.fuel_efficiency, -r.weather_impact) for r in got if r.mine_id == m)
        assert [(e, ratio) for e, ratio, _ in block] == [(e, ratio) for _, e, _, _ in machines for ratio in ratios]
        assert sorted(-impact for _, _, impact in block if impact) == [5.0 + m, 7.0 + m] and all(e == "M00" for e, _, i in block if i)
