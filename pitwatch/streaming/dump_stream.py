"""Streaming upsert of export files into the current production table.

Export files land as Parquet files of statement rows (one landed file per
export file).  The stream parses the production tuples of the files that have arrived
and appends them to the current production table, which is
read with the keyed-replace rule (latest exported_at wins, then the greater
file_name).  The files of a micro-batch are parsed and written together, but each is one
table commit that names it; a file
named by a commit is skipped, whether its batch is replayed after a stop or the
file has landed again.  So a file costs its own rows, not the whole table; now and
then the appended rows are folded into one row per shift.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitwatch.operators.production import current_production
from pitwatch.sinks import tables
from pitwatch.sinks.schemas import CURRENT_PRODUCTION
from pitwatch.sources.sql_dump import parse_production_inserts

#: Appends after which the table is folded into one row per shift, if they are half of all.
FOLD_AFTER = 100

STATEMENT_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("exported_at", T.TimestampNTZType()),
    T.StructField("stmt_no", T.LongType()), T.StructField("statement", T.StringType()),
])


def statement_stream(spark: SparkSession, landing_path: str, files_per_batch: int = 100) -> DataFrame:
    return (spark.readStream.schema(STATEMENT_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_path))


def _run_id(file_name: str) -> str:
    """Name of an export file as the run id of its commit."""
    return quote(file_name, safe="").replace("~", "%7E")


def applied_files(spark: SparkSession, table_dir: str) -> set[str]:
    """Export files that the table holds; a commit may name several, joined by commas."""
    return {unquote(name) for run in tables.committed_runs(spark, table_dir) for name in run.split(",")}


def fold(spark: SparkSession, table_dir: str) -> None:
    """Rewrite the table with one row per shift."""
    read_version = tables.version(spark, table_dir)
    tables.replace(current_table(spark, table_dir), table_dir, sort_by=["date", "mine_id", "shift"], read_version=read_version)


def start_dump_upsert(stream: DataFrame, table_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = {row["file_name"] for row in batch.select("file_name").distinct().collect()}
        applied = applied_files(spark, table_dir)
        if new := sorted(landed - applied):
            tuples = parse_production_inserts(batch.where(F.col("file_name").isin(new)))
            numbered = tuples.select(*CURRENT_PRODUCTION.fieldNames(), F.array_position(F.lit(new), F.col("file_name")).alias("export"))
            tables.append_each(numbered, table_dir, "export", {at: _run_id(name) for at, name in enumerate(new, 1)})
            # Waiting for half of all files keeps the rewritten rows in proportion to the appended ones.
            if len(tables.live_paths(spark, table_dir)) > max(FOLD_AFTER, len(applied | landed) // 2):
                fold(spark, table_dir)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each shift's current values, with the export file that they came from."""
    return current_production(tables.read_table(spark, table_dir, CURRENT_PRODUCTION)).select(
        "date", "mine_id", "shift", "tons_extracted", "quality_grade", "file_name",
        F.col("exported_at").cast("timestamp_ntz").alias("exported_at"))
