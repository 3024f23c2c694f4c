"""Commit-logged table folders: all-or-nothing writes, restarts, merges, refresh."""

from __future__ import annotations

import os

import pytest

from pitwatch.plans import loads
from pitwatch.plans.inputs import Inputs

from row_checks import assert_same_rows, data_dir

SCHEMA = "k bigint, v string"


def test_keyed_replace_is_idempotent(spark, tmp_path):
    inputs = Inputs(spark, data_dir("odd"))
    t = str(tmp_path / "metrics")
    once = loads.replace_metrics(inputs.daily_metrics, t, 5, "2026-03-01 00:00:00").collect()
    twice = loads.replace_metrics(inputs.daily_metrics, t, 5, "2026-03-01 00:00:00").collect()
    assert_same_rows(once, twice)
    keys = [(r.date, r.mine_id) for r in twice]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("cutoff", ["2025-06-01 00:00:00", "2025-10-15 12:00:00", "2026-02-20 00:00:00"])
def test_incremental_refresh_equals_full_run(spark, tmp_path, cutoff):
    base = data_dir("odd")
    refreshed = loads.incremental_refresh(spark, base, cutoff, str(tmp_path / "m")).collect()
    assert_same_rows(refreshed, Inputs(spark, base).daily_metrics.collect())


def test_job_writes_nothing_without_production(spark, tmp_path):
    base = tmp_path / "landed"
    odd = data_dir("odd")
    for name in ("equipment_sensors", "weather_payloads"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(str(base / f"{name}.parquet"))
    # Export files holding only a comment line, made up for the test.
    spark.createDataFrame([("empty.sql", None, 1, "-- nothing exported")],
                          "file_name string, exported_at timestamp_ntz, stmt_no bigint, statement string") \
        .write.parquet(str(base / "dump_statements.parquet"))
    folders = loads.RunFolders(str(tmp_path / "job"))
    assert loads.run_metrics_job(Inputs(spark, str(base)), folders, "run-1").count() == 0
    assert not os.path.exists(folders.root)


def test_missing_input_fails_before_any_write(spark, tmp_path):
    base = tmp_path / "landed"
    odd = data_dir("odd")
    spark.read.parquet(f"{odd}/dump_statements.parquet").write.parquet(str(base / "dump_statements.parquet"))
    folders = loads.RunFolders(str(tmp_path / "job"))
    with pytest.raises(Exception):
        loads.run_metrics_job(Inputs(spark, str(base)), folders, "run-1")
    assert not os.path.exists(folders.root)


def test_plain_append_twice_doubles_the_run(spark, tmp_path):
    metrics, t = Inputs(spark, data_dir("odd")).daily_metrics, str(tmp_path / "metrics")
    once = loads.append_metrics(metrics, t, 5, "2026-03-01 00:00:00").count()
    assert loads.append_metrics(metrics, t, 5, "2026-03-01 00:00:00").count() == 2 * once
