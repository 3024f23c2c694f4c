"""Edge cases of the dump, sensor and weather sources on small rows built here.

All statements, sensor lines and weather bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tracemalloc
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitwatch.operators.production import current_production, dump_statement_audit
from pitwatch.sources.sensor_csv import lines_of_files, parse_sensor_rows, quarantine_lines, read_sensor_csv_files
from pitwatch.sources.sql_dump import classify_statements, parse_production_inserts, split_statements, statements_of_files
from pitwatch.sources.weather import flatten_payloads, with_payload_status

T0 = dt.datetime(2025, 5, 1, 1, 0, 0)

STATEMENTS = [
    ("f1.sql", T0, 1, "-- Export of production_logs, made up"),
    ("f1.sql", T0, 2, "CREATE TABLE production_logs (\n  log_id INT,\n  date DATE\n);"),
    ("f1.sql", T0, 3, "LOCK TABLES production_logs WRITE;"),
    ("f1.sql", T0, 4, "INSERT INTO production_logs (date, mine_id, shift, tons_extracted, quality_grade) "
                      "VALUES ('2025-05-01', 1, 'Day', 100.50, 4.5), ('2025-05-01', 1, 'night ', -20.00, NULL);"),
    ("f1.sql", T0, 5, "insert into `production_logs` (log_id, quality_grade, tons_extracted, shift, mine_id, date)"
                      " values (7, 5.0, NULL, 'Day', 2, '2025-05-01'),\n(\n  8, 3.1,\n  0.00, 'NIGHT',\n  2, '2025-05-02'\n);"),
    ("f1.sql", T0, 5, "insert into `production_logs` (log_id, quality_grade, tons_extracted, shift, mine_id, date)"
                      " values (7, 5.0, NULL, 'Day', 2, '2025-05-01'),\n(\n  8, 3.1,\n  0.00, 'NIGHT',\n  2, '2025-05-02'\n);"),
    ("f1.sql", T0, 6, "-- INSERT INTO production_logs (date, mine_id, shift, tons_extracted, quality_grade) "
                      "VALUES ('2025-05-03', 1, 'Day', 1.00, 3.0);"),
    ("f1.sql", T0, 7, "INSERT INTO production_logs_staging (date, mine_id, shift, tons_extracted, quality_grade) "
                      "VALUES ('2025-05-03', 1, 'Day', 2.00, 3.0);"),
    ("f1.sql", T0, 8, "UNLOCK TABLES;"),
    ("f2.sql", T0 + dt.timedelta(days=7), 1,
     "INSERT INTO production_logs (date, mine_id, shift, tons_extracted, quality_grade) "
     "VALUES ('2025-05-01', 1, 'Day', 90.00, 4.0);"),
]
SCHEMA = "file_name string, exported_at timestamp_ntz, stmt_no bigint, statement string"


def test_dump_rows_bind_by_name_and_skip_other_statements(spark):
    rows = parse_production_inserts(spark.createDataFrame(STATEMENTS, SCHEMA))
    got = sorted((r.file_name, r.date.isoformat(), r.mine_id, r.shift, r.tons_extracted, r.quality_grade)
                 for r in rows.collect())
    assert got == sorted([
        ("f1.sql", "2025-05-01", 1, "Day", Decimal("100.50"), Decimal("4.5")),
        ("f1.sql", "2025-05-01", 1, "night ", Decimal("-20.00"), None),
        ("f1.sql", "2025-05-01", 2, "Day", None, Decimal("5.0")),
        ("f1.sql", "2025-05-02", 2, "NIGHT", Decimal("0.00"), Decimal("3.1")),
        ("f2.sql", "2025-05-01", 1, "Day", Decimal("90.00"), Decimal("4.0")),
    ])


def test_latest_export_replaces_whole_record(spark):
    current = current_production(parse_production_inserts(spark.createDataFrame(STATEMENTS, SCHEMA)))
    by_key = {(r.date.isoformat(), r.mine_id, r.shift): r for r in current.collect()}
    assert by_key[("2025-05-01", 1, "Day")].tons_extracted == Decimal("90.00")
    assert by_key[("2025-05-01", 1, "Day")].file_name == "f2.sql"
    assert by_key[("2025-05-01", 1, "Night")].quality_grade is None
    assert set(s for _, _, s in by_key) == {"Day", "Night"}
    again = current_production(current.select("date", "mine_id", "shift", "tons_extracted",
                                              "quality_grade", "file_name", "exported_at"))
    assert sorted(again.collect()) == sorted(current.collect())


def test_unreadable_tuple_fails_the_job(spark):
    bad = [("f3.sql", T0, 1, "INSERT INTO production_logs (date, mine_id, shift, tons_extracted, "
                             "quality_grade) VALUES ('2025-13-01', 1, 'Day', 1.0, 3.0);")]
    with pytest.raises(PySparkException):
        parse_production_inserts(spark.createDataFrame(bad, SCHEMA)).collect()
    bad = [("f3.sql", T0, 1, "INSERT INTO production_logs (date, mine_id, shift, tons_extracted, "
                             "quality_grade) VALUES ('2025-05-01', 1, 'Day', abc, 3.0);")]
    with pytest.raises(PySparkException):
        parse_production_inserts(spark.createDataFrame(bad, SCHEMA)).collect()


def test_statement_audit_kinds(spark):
    audit = dump_statement_audit(classify_statements(spark.createDataFrame(STATEMENTS, SCHEMA)))
    got = {(r.file_name, r.kind): (r.statements, r.tuples, r.landed_twice) for r in audit.collect()}
    assert got == {
        ("f1.sql", "comment"): (2, 0, True),
        ("f1.sql", "other"): (3, 0, True),
        ("f1.sql", "production_insert"): (2, 4, True),
        ("f1.sql", "other_insert"): (1, 0, True),
        ("f2.sql", "production_insert"): (1, 1, False),
    }


R0 = dt.datetime(2025, 5, 2, 6, 0, 0)
SENSOR_SCHEMA = ("source_file string, line_no bigint, received_at timestamp_ntz, timestamp string, "
                 "equipment_id string, status string, fuel_consumption string")
SENSOR_LINES = [
    ("a.csv", 2, R0, "2025-05-01 10:00:00", "EQ-1", "active", "1.5"),
    ("a.csv", 2, R0, "2025-05-01 10:00:00", "EQ-1", "active", "1.5"),
    ("a.csv", 3, R0, " 2025-05-01T11:00:00+08:00 ", "EQ-1", "Active", " 2.25 "),
    ("a.csv", 4, R0, "2025-05-01 12:00:00.123456", None, "idle", "NA"),
    ("a.csv", 5, R0, "01/05/2025 13:00", "EQ-2", "idle", "1"),
    ("a.csv", 6, R0, "not-a-time", "EQ-2", "idle", "1"),
    ("a.csv", 7, R0, None, "EQ-2", "idle", "1"),
    ("a.csv", 8, R0, "2025-05-01 23:59:59Z", "EQ-2", None, ""),
    ("a.csv", 9, R0, "2025-05-01 14:00:00", "EQ-2", "breakdown", "-0.5"),
    ("a.csv", 10, R0, "2025-05-01 15:00:00", " ", "maintenance", "x1"),
]


def test_sensor_parse_keeps_wall_clock_and_drops_bad_times(spark):
    rows = {r.line_no: r for r in parse_sensor_rows(spark.createDataFrame(SENSOR_LINES, SENSOR_SCHEMA)).collect()}
    assert sorted(rows) == [2, 3, 4, 8, 9, 10]
    assert rows[3].reading_ts == dt.datetime(2025, 5, 1, 11, 0, 0)
    assert rows[3].fuel_consumption == Decimal("2.2500")
    assert rows[4].reading_ts == dt.datetime(2025, 5, 1, 12, 0, 0, 123456)
    assert rows[4].fuel_consumption is None and rows[4].equipment_id is None
    assert rows[8].reading_date == dt.date(2025, 5, 1) and rows[8].fuel_consumption is None
    assert rows[9].fuel_consumption == Decimal("-0.5000")


def test_quarantine_reasons_in_order(spark):
    got = {r.line_no: r.reason for r in quarantine_lines(spark.createDataFrame(SENSOR_LINES, SENSOR_SCHEMA)).collect()}
    assert got == {3: "unknown_status", 4: "missing_equipment", 5: "bad_timestamp", 6: "bad_timestamp",
                   7: "bad_timestamp", 8: "unknown_status", 9: "negative_fuel", 10: "missing_equipment"}


def test_csv_files_bind_by_header_name(spark, tmp_path):
    # Made-up sensor files with reordered and extra columns and a quoted field.
    (tmp_path / "r1.csv").write_text(
        "status,extra,timestamp,equipment_id,fuel_consumption\n"
        "active,x,2025-05-01 10:00:00,EQ-1,1.5\n"
        "\"idle\",\"a,b\",2025-05-01 11:00:00,EQ-2,NA\n")
    (tmp_path / "r2.csv").write_text(
        "timestamp,equipment_id,status,fuel_consumption\n"
        "2025-05-01 12:00:00,,active,2\n")
    landed = read_sensor_csv_files(spark, str(tmp_path / "*.csv"))
    got = sorted((os.path.basename(r.source_file), r.line_no, r.timestamp, r.equipment_id, r.status,
                  r.fuel_consumption) for r in landed.collect())
    assert got == [("r1.csv", 2, "2025-05-01 10:00:00", "EQ-1", "active", "1.5"),
                   ("r1.csv", 3, "2025-05-01 11:00:00", "EQ-2", "idle", "NA"),
                   ("r2.csv", 2, "2025-05-01 12:00:00", None, "active", "2")]
    with pytest.raises(PySparkException):
        read_sensor_csv_files(spark, str(tmp_path / "missing" / "*.csv")).collect()


def _body(times, temps, precs):
    import json
    return json.dumps({"daily": {"time": times, "temperature_2m_mean": temps, "precipitation_sum": precs}})


PAYLOAD_SCHEMA = ("payload_id bigint, fetched_at timestamp_ntz, start_date string, end_date string, "
                  "http_status int, body string")


def test_weather_payload_status_and_rows(spark):
    # Made-up weather service responses, some of them deliberately broken.
    payloads = [
        (1, T0, "s", "e", 200, _body(["2025-05-01", "2025-05-02", "2025-5-3"], [27.0, 26.0, 25.0], [1.0, None, 2.0])),
        (1, T0, "s", "e", 200, _body(["2025-05-01", "2025-05-02", "2025-5-3"], [27.0, 26.0, 25.0], [1.0, None, 2.0])),
        (2, T0, "s", "e", 503, '{"error": true}'),
        (3, T0, "s", "e", 200, '{"daily": {"time": ["2025-05-01"'),
        (4, T0, "s", "e", 200, '{"hourly": {}}'),
        (5, T0, "s", "e", 200, _body(["2025-05-01"], [27.0, 1.0], [0.0])),
        (6, T0, "s", "e", 200, "[1, 2]"),
    ]
    df = spark.createDataFrame(payloads, PAYLOAD_SCHEMA)
    status = {r.payload_id: r.status for r in with_payload_status(df).collect()}
    assert status == {1: "ok", 2: "http_error", 3: "not_json", 4: "no_daily", 5: "unequal_lengths", 6: "not_json"}
    flat = sorted((r.payload_id, r.date.isoformat(), r.precipitation_sum) for r in flatten_payloads(df).collect())
    assert flat == [(1, "2025-05-01", 1.0), (1, "2025-05-02", None)]


def test_columns_bind_by_name_whatever_order(spark):
    df = spark.createDataFrame(STATEMENTS, SCHEMA).select("statement", "stmt_no", "exported_at", "file_name")
    assert parse_production_inserts(df).where(F.col("file_name") == "f1.sql").count() == 4


@pytest.mark.parametrize("values", [
    "('2025-05-01', 1, 'Day', 1.00, 4.0), ('2025-05-01', 2, 'Day', 1.00, 4.0",
    "('2025-05-01', 1, 'Day', 1.00, 4.0",
    "('2025-05-01', 1, 'Day', 1.00, 4.0) lost text ('2025-05-01', 2, 'Day', 1.00, 4.0);",
    "('2025-05-01', 1, 'Day', 1.239, 4.0);", "('2025-05-01', 1, 'Day', 1.00, 3.05);",
])
def test_nothing_in_an_insert_is_passed_over(spark, values):
    row = ("f.sql", T0, 1, f"INSERT INTO production_logs VALUES {values}")
    with pytest.raises(PySparkException, match="unreadable production tuple"):
        parse_production_inserts(spark.createDataFrame([row], "file_name string, exported_at timestamp_ntz, "
                                                              "stmt_no bigint, statement string")).collect()


def test_quoted_parentheses_and_escapes_are_text(spark):
    row = ("f.sql", T0, 1, r"INSERT INTO production_logs (note, date, mine_id, shift, tons_extracted, quality_grade) "
                           r"VALUES ('a (b), it''s \'so\'', '2025-05-01', 1, 'Day', 1.230, 4);")
    got = parse_production_inserts(spark.createDataFrame([row], "file_name string, exported_at timestamp_ntz, "
                                                                "stmt_no bigint, statement string")).collect()
    assert [(r.mine_id, r.shift, r.tons_extracted, r.quality_grade) for r in got] == [(1, "Day", Decimal("1.23"), Decimal("4.0"))]


def test_csv_line_may_start_with_an_empty_field(spark, tmp_path):
    (tmp_path / "a.csv").write_text("timestamp,equipment_id,status,fuel_consumption\n,HT-1,active,1.5\n")
    row = read_sensor_csv_files(spark, str(tmp_path / "*.csv")).collect()[0]
    assert (row.timestamp, row.equipment_id, row.status, row.fuel_consumption) == (None, "HT-1", "active", "1.5")


def test_weather_body_may_start_with_any_blank(spark):
    good = '{"daily": {"time": ["2025-05-01"], "temperature_2m_mean": [1.0], "precipitation_sum": [0.0]}}'
    bodies = ["\n\t" + good, "[" + good + "]", good[:-1], "12"]
    rows = [(n, T0, "2025-05-01", "2025-05-01", 200, body) for n, body in enumerate(bodies)]
    got = with_payload_status(spark.createDataFrame(
        rows, "payload_id bigint, fetched_at timestamp_ntz, start_date string, end_date string, http_status int, body string"))
    assert {r.payload_id: r.status for r in got.collect()} == {0: "ok", 1: "not_json", 2: "not_json", 3: "not_json"}


def test_whole_export_file(spark):
    text = ("/* a; b */ -- it's; c\r\nINSERT INTO production_logs_staging VALUES ('2025-05-01', 9, 'Day', 1.00, 4.0);\r\n"
            "/* x */ insert into production_logs (note, date, mine_id, shift, tons_extracted, quality_grade) values\r\n"
            "('); INSERT INTO production_logs VALUES (''--\\'', '2025-05-01', 1, 'Day ', 2.50, NULL), -- rest\r\n"
            "('', '2025-05-02', 1, 'Night', NULL, 4.5)")
    files = spark.createDataFrame([("a.sql", T0, text)] * 2, "file_name string, exported_at timestamp_ntz, content string")
    got = parse_production_inserts(statements_of_files(files)).collect()
    assert sorted((r.date.day, r.shift, r.tons_extracted, r.quality_grade) for r in got) == [
        (1, "Day ", Decimal("2.50"), None), (2, "Night", None, Decimal("4.5"))]


def test_whole_sensor_file(spark):
    text = ('﻿fuel_consumption,note,"timestamp",equipment_id,status\r\n1.5,"a, ""b""\nc",t1,HT-1,active\r\n\r\n'
            ',,t2, HT-2 ,"id,le"\r\nNA,x')
    files = spark.createDataFrame([("a.csv", T0, text)] * 2, "source_file string, landed_at timestamp_ntz, content string")
    assert [tuple(r)[1:] for r in lines_of_files(files).orderBy("line_no").collect()] == [
        (2, T0, "t1", "HT-1", "active", "1.5"), (5, T0, "t2", " HT-2 ", "id,le", None), (6, T0, None, None, None, "NA")]
    with pytest.raises(PySparkException):
        lines_of_files(files.withColumn("content", F.lit("timestamp,status\nt1,active\n"))).collect()


FILE_SCHEMA = "file_name string, exported_at timestamp_ntz, content string"
INSERT = "INSERT INTO production_logs VALUES "


@pytest.mark.parametrize("rest", ["'", " 'open", "/* open", "; UNLOCK 'TABLES; " + INSERT + "('2025-05-02', 1, 'Day', 1.0, 3.0);"])
def test_text_that_never_closes_fails_the_job(spark, rest):
    """Made-up file whose end is damaged behind a whole tuple."""
    files = spark.createDataFrame([("a.sql", T0, f"{INSERT}('2025-05-01', 1, 'Day', 1.0, 3.0){rest}")], FILE_SCHEMA)
    with pytest.raises(PySparkException, match="unclosed"):
        parse_production_inserts(statements_of_files(files)).collect()


def test_long_inserts_come_in_pieces(spark):
    rows = [f"('2025-05-{1 + n % 28:02}', {n}, 'Da;y), (', {n}.25, NULL)" for n in range(500)]
    text = "-- it's made up\n" + INSERT + " /* , */ ,\r\n".join(rows) + f"; LOCK TABLES x; {INSERT}{rows[0]}"
    files = spark.createDataFrame([("a.sql", T0, text), ("a.sql", T0, text), ("b.sql", T0, None)], FILE_SCHEMA)
    whole = statements_of_files(files)
    pieces = statements_of_files(files, piece_bytes=1000)
    assert whole.count() == 3 and pieces.count() > 20
    assert max(len(r.statement) for r in pieces.collect()) < 1200
    assert [r.stmt_no for r in pieces.select("stmt_no").distinct().orderBy("stmt_no").collect()] == [1, 2, 3]
    got = parse_production_inserts(pieces).collect()
    assert len(got) == 501 and sorted(got) == sorted(parse_production_inserts(whole).collect())


def test_a_long_statement_needs_little_memory():
    text = (INSERT + ",\n".join(["('2025-05-01', 1, 'Day', 100.50, 4.5)"] * 500_000) + ";").encode()
    tracemalloc.start()
    tuples = sum(statement.count(b"Day") for _, _, statement in split_statements(memoryview(text)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert tuples == 500_000 and peak < len(text) / 4


def test_large_sensor_file_is_read_in_parts(spark):
    """Line numbers stay exact wherever a made-up file with quoted line breaks is cut."""
    rows = [f't{n},"HT,""{n}""\n\n",active,{n}' + "\r\n" * (1 + n % 3) for n in range(300)]
    files = spark.createDataFrame([("a.csv", T0, "timestamp,equipment_id,\"status\",fuel_consumption\n" + "".join(rows))],
                                  "source_file string, landed_at timestamp_ntz, content string")
    whole = lines_of_files(files).orderBy("line_no").collect()
    parts = lines_of_files(files, part_bytes=500).withColumn("task", F.spark_partition_id()).orderBy("line_no").collect()
    assert len(whole) == 300 and [tuple(r) for r in whole] == [tuple(r)[:-1] for r in parts]
    starts = [2 + sum(row.count("\n") for row in rows[:n]) for n in range(300)]
    assert [(r.line_no, r.equipment_id) for r in whole] == [(line, f'HT,"{n}"\n\n') for n, line in enumerate(starts)]
