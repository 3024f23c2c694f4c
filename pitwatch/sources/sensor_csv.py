"""Sensor CSV rows -> typed machine readings.

Landed rows carry ``source_file``, ``line_no`` and ``received_at`` next to the
four CSV fields ``timestamp``, ``equipment_id``, ``status`` and
``fuel_consumption`` (all text).  :func:`read_sensor_csv_files` produces the
same shape straight from raw CSV files, binding the fields by header name.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.functions.columns import SENSOR_STATUSES, parse_decimal_text, parse_reading_ts

#: Bytes of a CSV file that one task reads at once.
PART_BYTES = 8 << 20

SENSOR_FIELDS = ("timestamp", "equipment_id", "status", "fuel_consumption")

SENSOR_COLUMNS = ("source_file", "line_no", "received_at", "reading_ts", "reading_date",
                  "equipment_id", "status", "fuel_consumption")


def deal_lines(landed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Lines dealt out by their key, so that all copies of a line meet in one of ``tasks`` tasks."""
    return landed.repartition(*([tasks] if tasks else []), "source_file", "line_no")


def read_sensor_lines(lines: DataFrame) -> DataFrame:
    """Lines with their reading time and fuel read."""
    return lines.select("source_file", "line_no", F.col("received_at").cast("timestamp_ntz").alias("received_at"),
                        parse_reading_ts("timestamp").alias("reading_ts"), "equipment_id", "status",
                        parse_decimal_text("fuel_consumption").alias("fuel_consumption"))


def dedup_sensor_lines(landed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Landed lines with their reading time and fuel read, each (source_file, line_no) once.

    A line landed twice is there as a whole copy.  Lines are dealt out by their key, read, and
    hashed within their partition: one shuffle and no sort.  Of what tells lines apart only the
    key and the two short texts are hashed; time and fuel have a fixed width by then, and those
    that a job does not use are never read.  Reading lines after the shuffle spreads that work
    whatever the layout of the landed files.  A task holds its lines in memory, so large tables
    need more ``tasks``.
    """
    landed = landed.select("source_file", "line_no", "received_at", "timestamp", "equipment_id", "status", "fuel_consumption")
    return read_sensor_lines(deal_lines(landed, tasks)).dropDuplicates(["source_file", "line_no", "equipment_id", "status"])


def parse_sensor_lines(lines: DataFrame, keep_unreadable: bool = False) -> DataFrame:
    """Typed readings of de-duplicated lines; unreadable reading times are dropped.

    With ``keep_unreadable`` those lines stay, with a null reading time and
    date.  Fuel text that is empty, 'NA' or not a number is null.
    """
    if not keep_unreadable:
        lines = lines.where(F.col("reading_ts").isNotNull())
    return lines.withColumn("reading_date", F.to_date("reading_ts")).select(*SENSOR_COLUMNS)


def parse_sensor_rows(landed: DataFrame) -> DataFrame:
    """Readable sensor lines, each (source_file, line_no) once, typed."""
    return parse_sensor_lines(dedup_sensor_lines(landed))


def quarantine_reason() -> F.Column:
    """First failing check of a landed sensor line, null when it passes all."""
    ts = parse_reading_ts("timestamp")
    fuel = parse_decimal_text("fuel_consumption")
    eq = F.col("equipment_id")
    status = F.col("status")
    return (F.when(ts.isNull(), F.lit("bad_timestamp"))
            .when(eq.isNull() | (F.trim(eq) == ""), F.lit("missing_equipment"))
            .when(status.isNull() | ~status.isin(*SENSOR_STATUSES), F.lit("unknown_status"))
            .when(fuel.isNull(), F.lit("missing_fuel"))
            .when(fuel < 0, F.lit("negative_fuel")))


def quarantine_lines(landed: DataFrame) -> DataFrame:
    """Unusable or suspicious landed lines with the first failing reason.

    Only these few are shuffled to find lines that landed twice.
    """
    return (landed
            .select("source_file", "line_no", "timestamp", "equipment_id", "status", "fuel_consumption")
            .where(quarantine_reason().isNotNull())
            .distinct()
            .select("source_file", "line_no", quarantine_reason().alias("reason")))


def _record_end(text: bytes, start: int, least: int) -> int:
    """Where the first record ends that reaches byte ``least``; one starts at ``start``.

    A line break ends a record if the quotes before it pair up.
    """
    quotes, at = text.count(b'"', start, least), least
    while (end := text.find(b"\n", at)) >= 0:
        quotes += text.count(b'"', at, end)
        at = end + 1
        if quotes % 2 == 0:
            return at
    return len(text)


def csv_parts(text: bytes, part_bytes: int) -> Iterator[tuple[bytes, int, bytes]]:
    """Header, number of the first line, and text of consecutive parts of a CSV file, whole records each."""
    start = _record_end(text, 0, 0)
    header, line = text[:start], text.count(b"\n", 0, start) + 1
    while True:
        end = _record_end(text, start, min(start + part_bytes, len(text)))
        yield header, line, text[start:end]
        line += text.count(b"\n", start, end)
        start = end
        if start == len(text):
            return


def csv_records(header: str, first_line: int, content: str) -> Iterator[tuple[int, list[str | None]]]:
    """Line number and sensor fields of each record of a part of a CSV file.

    Fields bind to the header by name.  A record's number is that of the line
    it starts on; empty lines count but are no records.  Empty fields are null.
    """
    csv.field_size_limit(1 << 30)
    lines = lambda text: (line + "\n" for line in text.split("\n"))
    names = [name.strip().lower() for name in next(csv.reader(lines(header.removeprefix("\ufeff"))))]
    places = [names.index(name) for name in SENSOR_FIELDS]
    reader, start = csv.reader(lines(content)), first_line
    for fields in reader:
        if fields:
            yield start, [fields[at] or None if at < len(fields) else None for at in places]
        start = first_line + reader.line_num


def _part_batches(batches: Iterator[pa.RecordBatch], part_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            file = batch.slice(at, 1)
            text = file.column("content").cast(pa.binary())[0].as_py()
            for header, line, part in csv_parts(text, part_bytes) if text is not None else ():
                yield pa.RecordBatch.from_arrays(
                    [file.column("source_file"), file.column("received_at"), pa.array([header], pa.binary()), pa.array([line], pa.int64()),
                     pa.array([part], pa.binary())], ["source_file", "received_at", "header", "line_no", "content"])


def _record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            if records := list(csv_records(part["header"].decode(), part["line_no"], part["content"].decode())):
                columns = [pa.array(values, pa.string()) for values in zip(*[fields for _, fields in records])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["source_file"]] * len(records), pa.string()), pa.array([n for n, _ in records], pa.int64()),
                     pa.array([part["received_at"]] * len(records), pa.timestamp("us")), *columns],
                    ["source_file", "line_no", "received_at", *SENSOR_FIELDS])


def lines_of_files(files: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Landed-row shape of whole sensor CSV files (``source_file``, ``landed_at``, ``content``).

    A file landed twice counts once.  A header that lacks a sensor field fails the job.  Files are
    cut between records first, which costs little, and the parts are read by as many tasks as there
    are; so a large file takes no longer than many small ones.
    """
    ids = "source_file string, received_at timestamp_ntz"
    parts = (files.dropDuplicates(["source_file"])
             .select("source_file", F.col("landed_at").cast("timestamp_ntz").alias("received_at"), "content")
             .mapInArrow(partial(_part_batches, part_bytes=part_bytes), f"{ids}, header binary, line_no bigint, content binary"))
    return (parts.repartition("source_file", "line_no")
            .mapInArrow(_record_batches, "source_file string, line_no bigint, received_at timestamp_ntz, "
                        + ", ".join(f"{name} string" for name in SENSOR_FIELDS)))


def read_sensor_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Landed-row shape of the sensor CSV files under a path.

    Each file is cut into parts of whole records, so line numbers are exact and
    large files are read in parallel too.  A missing path raises.  ``received_at`` is the file's
    modification time.
    """
    return lines_of_files(spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"), F.col("value").alias("content")))
