"""Jobs over the SQL export statements.  Each takes (spark, base_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.operators import production as P
from pitwatch.plans.inputs import Inputs
from pitwatch.session import new_run_dir
from pitwatch.sinks import tables
from pitwatch.sinks.schemas import CURRENT_PRODUCTION, PRODUCTION_LOGS
from pitwatch.sources.sql_dump import parse_production_inserts, statements_of_files
from pitwatch.sources.tables import read_table


def sql_dump_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed production rows, one per value tuple of the production inserts."""
    return Inputs(spark, base_dir).tuples


def sql_dump_file_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed production rows of whole export files, one per value tuple."""
    return parse_production_inserts(statements_of_files(read_table(spark, base_dir, "export_files"))).drop("stmt_no")


def write_current_production(inputs: Inputs, table_dir: str) -> DataFrame:
    """Merge the exports into the current production table and switch to the new version."""
    tables.replace(inputs.current, table_dir, sort_by=["date", "mine_id", "shift"])
    return tables.read_table(inputs.spark, table_dir, CURRENT_PRODUCTION)


def production_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current production: per shift key, the latest export's values."""
    return write_current_production(Inputs(spark, base_dir), new_run_dir(spark, "current_production"))


def clean_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current shift rows with negative tonnage clamped to zero; the row and its grade stay."""
    return Inputs(spark, base_dir).clean


def daily_production(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clamped tonnage and shift count per mine and day."""
    return Inputs(spark, base_dir).daily_prod


def daily_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean quality grade per mine and day."""
    return P.daily_quality(Inputs(spark, base_dir).clean)


def daily_production_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tonnage and mean grade per mine and day, from one aggregate."""
    return Inputs(spark, base_dir).dpq


def dump_statement_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements and production tuples per export file and statement kind."""
    return P.dump_statement_audit(Inputs(spark, base_dir).classified)


def daily_production_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mine-day's production as it was known over time, while late and corrected exports came in."""
    return P.daily_production_history(Inputs(spark, base_dir).tuples)


def production_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each change a later export made to a shift record, old and new values side by side."""
    return P.production_corrections(Inputs(spark, base_dir).tuples)


def duplicate_production_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shift records exported in several files, with how many value versions they had."""
    return P.duplicate_production_records(Inputs(spark, base_dir).tuples)


def negative_tonnage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative, zero and missing tonnage per mine and month, and the tons clamping removed."""
    return P.negative_tonnage_report(Inputs(spark, base_dir).current)


def missing_shift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mine-days inside each mine's reporting period that lack a Day or Night record."""
    return P.missing_shift_report(Inputs(spark, base_dir).current)


def orphan_production_mines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mines reporting production that the mine registry does not know."""
    i = Inputs(spark, base_dir)
    return P.orphan_production_mines(i.current, i.mines)


def load_production_logs(inputs: Inputs, table_dir: str) -> DataFrame:
    """Replace the analytical production table, partitioned by month and sorted.

    Tasks take ranges of days and mines, so a large month is written by several.
    """
    rows = inputs.current.select("date", "mine_id", "shift", "tons_extracted", "quality_grade",
                                 F.date_format("date", "yyyy-MM").alias("month"))
    tables.replace(rows.repartitionByRange("date", "mine_id"), table_dir,
                   sort_by=["date", "mine_id"], partition_by=["month"])
    return tables.read_table(inputs.spark, table_dir, PRODUCTION_LOGS)


def production_logs_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the analytical production table, partitioned by month, with current production."""
    return load_production_logs(Inputs(spark, base_dir), new_run_dir(spark, "production_logs"))
