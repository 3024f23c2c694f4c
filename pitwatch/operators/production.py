"""Production operators: current production, cleaning, daily totals, audits.

Input rows come from :func:`pitwatch.sources.sql_dump.parse_production_inserts`
(one row per value tuple of an export file).  Every aggregate here is a hash
or sort aggregate with a map-side partial step, so hot keys are combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwatch.functions.columns import SHIFTS, clamp_at_zero, month_of, normalise_shift, plain_mean
from pitwatch.sources.sql_dump import KIND_PRODUCTION

PRODUCTION_KEY = ["date", "mine_id", "shift"]


def normalised_tuples(tuples: DataFrame) -> DataFrame:
    """Parsed tuples with shift as 'Day'/'Night', each file's tuple once."""
    return (tuples.withColumn("shift", normalise_shift("shift"))
            .dropDuplicates(["file_name", "date", "mine_id", "shift"]))


def current_production(tuples: DataFrame) -> DataFrame:
    """Keyed replace: per (date, mine_id, shift) the latest export wins whole.

    Latest means the greatest exported_at, then the greater file_name.  The
    winner is picked with ``max(struct(...))``, which aggregates partially on
    each map task, so a key exported in many files shuffles one row per task.
    Running it again on its own output gives the same rows.
    """
    winner = F.max(F.struct("exported_at", "file_name", "tons_extracted", "quality_grade"))
    return (tuples
            .withColumn("shift", normalise_shift("shift"))
            .groupBy(*PRODUCTION_KEY).agg(winner.alias("w"))
            .select("date", "mine_id", "shift",
                    F.col("w.tons_extracted").alias("tons_extracted"),
                    F.col("w.quality_grade").alias("quality_grade"),
                    F.col("w.file_name").alias("file_name"),
                    F.col("w.exported_at").alias("exported_at")))


def clean_production(current: DataFrame) -> DataFrame:
    """Shift rows with tons clamped at zero; the row and its grade stay."""
    return current.select(
        "date", "mine_id", "shift", "tons_extracted",
        clamp_at_zero("tons_extracted").cast("decimal(10,2)").alias("tons_clamped"),
        "quality_grade")


def _production_sum() -> F.Column:
    return F.coalesce(F.sum("tons_clamped"), F.lit(0)).cast("double")


def daily_production(clean: DataFrame) -> DataFrame:
    """Clamped tonnage and shift count per (date, mine_id)."""
    return (clean.groupBy("date", "mine_id")
            .agg(_production_sum().alias("total_production_daily"),
                 F.count(F.lit(1)).alias("shifts")))


def daily_quality(clean: DataFrame) -> DataFrame:
    """Unweighted mean grade per (date, mine_id), negative-ton shifts included."""
    return (clean.groupBy("date", "mine_id")
            .agg(plain_mean("quality_grade").alias("average_quality_grade")))


def daily_production_quality(clean: DataFrame) -> DataFrame:
    """Tonnage and mean grade per mine-day, computed in one aggregate."""
    return (clean.groupBy("date", "mine_id")
            .agg(_production_sum().alias("total_production_daily"),
                 plain_mean("quality_grade").alias("average_quality_grade")))


def daily_production_history(tuples: DataFrame) -> DataFrame:
    """What each mine-day's tonnage and mean grade were known to be, and from when to when.

    Only exports that hold a mine-day can change it, so its history is a window over those.
    At each export time a shift has the values of its latest export until then.  Rows that
    leave both figures as they were are dropped; ``known_to`` is null for what still holds.
    """
    values = F.struct("tons_extracted", "quality_grade")
    exports = (tuples.withColumn("shift", normalise_shift("shift")).groupBy("date", "mine_id", "exported_at")
               .agg(*[F.max_by(values, F.when(F.col("shift") == s, F.col("file_name"))).alias(s) for s in SHIFTS]))
    by_time = Window.partitionBy("date", "mine_id").orderBy("exported_at")
    known = exports.select("date", "mine_id", "exported_at", *[F.last(s, ignorenulls=True).over(by_time).alias(s) for s in SHIFTS])
    grades = [F.col(f"{s}.quality_grade") for s in SHIFTS]
    none = F.lit(0).cast("decimal(10,2)")
    tons = sum(F.coalesce(clamp_at_zero(f"{s}.tons_extracted"), none) for s in SHIFTS).cast("double")
    graded = F.nullif(sum(g.isNotNull().cast("int") for g in grades), F.lit(0))
    grade = sum(F.coalesce(g, F.lit(0).cast("decimal(3,1)")) for g in grades).cast("double") / graded
    states = known.select("date", "mine_id", "exported_at", F.struct(
        tons.alias("total_production_daily"), grade.alias("average_quality_grade")).alias("state"))
    return (states.withColumn("before", F.lag("state").over(by_time))
            .where(~F.col("state").eqNullSafe(F.col("before")))
            .select("date", "mine_id", F.col("exported_at").alias("known_from"),
                    F.lead("exported_at").over(by_time).alias("known_to"), "state.*"))


def production_corrections(tuples: DataFrame) -> DataFrame:
    """Each change a later export made to a shift record.

    Files holding a key are ordered by (exported_at, file_name); a row is
    emitted for a file whose tons or grade differ from the previous file's.
    The window is partitioned by the shift key, which holds one row per file.
    """
    t = normalised_tuples(tuples)
    w = Window.partitionBy(*PRODUCTION_KEY).orderBy("exported_at", "file_name")
    prev = (t.withColumn("old_tons", F.lag("tons_extracted").over(w))
            .withColumn("old_grade", F.lag("quality_grade").over(w))
            .withColumn("_n", F.row_number().over(w)))
    changed = (F.col("_n") > 1) & (~F.col("old_tons").eqNullSafe(F.col("tons_extracted"))
                                   | ~F.col("old_grade").eqNullSafe(F.col("quality_grade")))
    return prev.where(changed).select(
        "date", "mine_id", "shift", "file_name", "exported_at",
        "old_tons", F.col("tons_extracted").alias("new_tons"),
        "old_grade", F.col("quality_grade").alias("new_grade"))


def duplicate_production_records(tuples: DataFrame) -> DataFrame:
    """Shift records exported in two or more files, with their value versions."""
    t = normalised_tuples(tuples)
    # Two-level count: grouping keys treat null as equal to null, and no
    # group is ever collected into a list.
    per_version = (t.groupBy(*PRODUCTION_KEY, "tons_extracted", "quality_grade")
                   .agg(F.count(F.lit(1)).alias("files"),
                        F.min("exported_at").alias("first_exported_at"),
                        F.max("exported_at").alias("last_exported_at")))
    return (per_version.groupBy(*PRODUCTION_KEY)
            .agg(F.sum("files").cast("bigint").alias("files"),
                 F.count(F.lit(1)).alias("value_versions"),
                 F.min("first_exported_at").alias("first_exported_at"),
                 F.max("last_exported_at").alias("last_exported_at"))
            .where(F.col("files") >= 2))


def negative_tonnage_report(current: DataFrame) -> DataFrame:
    """Per mine and month: negative, zero and missing tonnage, and tons clamped away."""
    tons = F.col("tons_extracted")
    return (current.groupBy("mine_id", month_of("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("shift_rows"),
                 F.count_if(tons < 0).alias("negative_rows"),
                 F.count_if(tons == 0).alias("zero_rows"),
                 F.count_if(tons.isNull()).alias("null_rows"),
                 F.coalesce(F.sum(F.when(tons < 0, -tons)), F.lit(0))
                 .cast("decimal(20,2)").alias("removed_tons")))


def missing_shift_report(current: DataFrame) -> DataFrame:
    """Mine-days in each mine's reporting period lacking a Day or Night record.

    The calendar is generated per mine with ``sequence`` over its first and
    last date, so the work grows with mines x days, never with shift rows.
    """
    seen = (current.groupBy("date", "mine_id")
            .agg(F.max((F.col("shift") == "Day").cast("int")).alias("has_day"),
                 F.max((F.col("shift") == "Night").cast("int")).alias("has_night")))
    periods = (current.groupBy("mine_id")
               .agg(F.min("date").alias("first"), F.max("date").alias("last"))
               .select("mine_id", F.explode(F.sequence("first", "last", F.expr("interval 1 day")))
                       .alias("date")))
    joined = periods.join(seen, ["date", "mine_id"], "left")
    day = F.coalesce(F.col("has_day"), F.lit(0)) == 1
    night = F.coalesce(F.col("has_night"), F.lit(0)) == 1
    missing = (F.when(~day & ~night, F.lit("both"))
               .when(~day, F.lit("Day"))
               .when(~night, F.lit("Night")))
    return (joined.select("date", "mine_id", missing.alias("missing_shift"))
            .where(F.col("missing_shift").isNotNull()))


def orphan_production_mines(current: DataFrame, mines: DataFrame) -> DataFrame:
    """Mines reporting production that the registry does not know."""
    clean = clean_production(current)
    return (clean.join(mines.select("mine_id"), "mine_id", "left_anti")
            .groupBy("mine_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.coalesce(F.sum("tons_clamped"), F.lit(0)).cast("decimal(20,2)").alias("total_tons")))


def dump_statement_audit(classified: DataFrame) -> DataFrame:
    """Statements and production tuples per export file and statement kind.

    Kinds and tuple counts are computed where the statements are read; only
    (file, statement number, kind, count) rows are shuffled.
    """
    per_stmt = (classified.groupBy("file_name", "stmt_no")
                .agg(F.first("kind").alias("kind"), F.first("tuples").alias("tuples"),
                     F.count(F.lit(1)).alias("copies")))
    per_file = (per_stmt.groupBy("file_name")
                .agg(F.max(F.col("copies") > 1).alias("landed_twice")))
    per_kind = (per_stmt.groupBy("file_name", "kind")
                .agg(F.count(F.lit(1)).alias("statements"),
                     F.sum(F.when(F.col("kind") == KIND_PRODUCTION, F.col("tuples"))
                           .otherwise(F.lit(0))).cast("bigint").alias("tuples")))
    return per_kind.join(per_file, "file_name").select(
        "file_name", "kind", "statements", "tuples", "landed_twice")
