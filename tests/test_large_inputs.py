"""Jobs keep the work of a task, and what they compute again, small when their tables grow."""

from __future__ import annotations

from math import ceil

import pytest

from pitwatch.plans import inputs

from row_checks import data_dir


def test_more_sensor_lines_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(inputs, "LINES_PER_TASK", 100)
    stages = inputs.Inputs(spark, data_dir("sf0.001"))
    assert stages.sensor_lines.rdd.getNumPartitions() == ceil(stages.sensors_landed.count() / 100) > 8
