"""SQL export statements -> typed production rows.

Export files are landed one statement per row (``file_name``, ``exported_at``,
``stmt_no``, ``statement``).  Statement text is never executed: inserts into
``production_logs`` are recognised with a regular expression, their value
tuples are split into tokens and each token is cast to its column type.  All
of it runs as Spark expressions on the executors, so a dump of any size is
parsed in parallel, one statement per row.

Whole export files are cut into such rows first.  An insert of any length
becomes rows of bounded size, cut between its tuples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwatch.functions.columns import once

PRODUCTION_TABLE = "production_logs"

# Column order of the production table's DDL, used when an insert has no
# column list of its own.
PRODUCTION_COLUMNS = ("date", "mine_id", "shift", "tons_extracted", "quality_grade")

# INSERT INTO <name> [(<columns>)] VALUES <tuples> -- keywords in any case,
# the table name optionally in backticks.
_INSERT = (
    r"(?s)^\s*(?i:insert)\s+(?i:into)\s+`?([A-Za-z0-9_$]+)`?\s*"
    r"(\([^)]*\))?\s*(?i:values)\s*(.*)$"
)
_ANY_INSERT = r"(?s)^\s*(?i:insert)\s"
_COMMENT = r"(?s)^\s*(--|/\*)"
# A quoted string, in which '' or \' stands for a quote.
_QUOTED = r"'[^'\\]*+(?:(?:''|\\.)[^'\\]*+)*+'"
# One parenthesised value tuple; it may span lines and hold parentheses in quotes.
_TUPLE = rf"(?s)\(([^()']*+(?:{_QUOTED}[^()']*+)*+)\)"
# One value inside a tuple: a quoted string or a bare word.
_TOKEN = rf"(?s){_QUOTED}|[^,\s][^,]*"
# What may be left of a VALUES clause without its tuples.
_BETWEEN_TUPLES = r"^[\s,]*;?\s*$"

#: Bytes of an insert in one row; a longer one goes on in further rows.
PIECE_BYTES = 1 << 20
#: Bytes of rows that are passed on at once.
BATCH_BYTES = 4 << 20

# What matters for cutting a file: quoted text, comments, the end of a statement and of a tuple that
# another one follows.  A quote or a comment that never closes is matched by its first characters.
_MARK = re.compile(rb"'[^'\\]*+(?:\\.[^'\\]*+)*+'|--[^\n]*+|/\*.*?\*/|;|\)(?=(?:\s++|/\*.*?\*/|--[^\n]*+\n)*+,)|(?P<unclosed>'|/\*)", re.S)
_INSERT_HEAD = re.compile(rb"\s*insert\s+into\s+`?[\w$]+`?\s*(?:\([^)]*\))?\s*values", re.I)

KIND_PRODUCTION = "production_insert"
KIND_OTHER_INSERT = "other_insert"
KIND_COMMENT = "comment"
KIND_OTHER = "other"


def split_statements(text: bytes | memoryview, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, bytes]]:
    """Number, piece and text of the statements of one export file, without comments.

    An insert longer than ``piece_bytes`` comes in pieces, each an insert of its own with the
    next tuples, so that only a piece is held beside the file.  Raises ``ValueError`` on a quote
    or comment that never closes, as it hides all that follows.
    """
    number, piece, held, size, start, head = 1, 0, [], 0, 0, None
    for mark in _MARK.finditer(text):
        first, end = text[mark.start()], mark.end()
        if mark["unclosed"]:
            raise ValueError(f"unclosed quote or comment at byte {mark.start()}")
        if first in b"-/":  # a comment counts as a blank
            held += [bytes(text[start:mark.start()]), b" "]
            size += mark.start() - start + 1
            start = end
        elif first == 0x3B:  # a semicolon
            statement = b"".join([*held, text[start:end]])
            if piece or statement.strip(b" \t\r\n;"):
                yield number, piece, statement
                number += 1
            piece, held, size, start, head = 0, [], 0, end, None
        elif first == 0x29 and size + end - start > piece_bytes and head != b"":
            whole = b"".join([*held, text[start:end]])
            if head is None:
                found = _INSERT_HEAD.match(whole)
                head = found[0] if found else b""
            if head:
                yield number, piece, whole
                piece, held, size, start = piece + 1, [head, b" "], 0, end
    rest = b"".join([*held, text[start:]])
    if piece or rest.strip(b" \t\r\n;"):
        yield number, piece, rest


def _statement_batches(batches: Iterator[pa.RecordBatch], piece_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            name, exported_at, content = [column.slice(at, 1) for column in batch.columns]
            if not content[0].is_valid:
                continue
            rows: list[tuple[int, int, bytes]] = []

            def flush() -> pa.RecordBatch:
                same = pa.array([0] * len(rows))
                numbers, pieces, statements = zip(*rows)
                return pa.RecordBatch.from_arrays(
                    [name.take(same), exported_at.take(same), pa.array(numbers, pa.int64()), pa.array(pieces, pa.int64()),
                     pa.array(statements, pa.binary()).cast(pa.string())], ["file_name", "exported_at", "stmt_no", "piece", "statement"])

            try:
                for row in split_statements(memoryview(content.cast(pa.binary())[0].as_buffer()), piece_bytes):
                    rows.append(row)
                    if sum(len(text) for _, _, text in rows[-1000:]) > BATCH_BYTES or len(rows) == 1000:
                        yield flush()
                        rows = []
            except ValueError as error:
                raise ValueError(f"{name[0]}: {error}") from None
            if rows:
                yield flush()


def statements_of_files(files: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Statement rows of whole export files (``file_name``, ``exported_at``, ``content``).

    A file landed twice counts once, and one without content has no statements.  Long inserts
    take several rows, told apart by ``piece``.  A quote or comment that never closes fails the job.
    """
    once = files.select("file_name", "exported_at", "content").dropDuplicates(["file_name"])
    schema = (T.StructType(once.schema.fields[:2]).add("stmt_no", "long").add("piece", "long").add("statement", "string"))
    return once.mapInArrow(partial(_statement_batches, piece_bytes=piece_bytes), schema)


def read_sql_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Statement rows of the ``.sql`` files under a path; their times are those of the files."""
    return statements_of_files(spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"), F.col("value").alias("content")))


def _table_name() -> Column:
    return F.regexp_extract("statement", _INSERT, 1)


def statement_kind(table: str = PRODUCTION_TABLE) -> Column:
    """'production_insert', 'other_insert', 'comment' or 'other'."""
    s = F.col("statement")
    is_insert = s.rlike(_INSERT)
    return (F.when(s.rlike(_COMMENT), F.lit(KIND_COMMENT))
            .when(is_insert & (_table_name() == F.lit(table)), F.lit(KIND_PRODUCTION))
            .when(s.rlike(_ANY_INSERT), F.lit(KIND_OTHER_INSERT))
            .otherwise(F.lit(KIND_OTHER)))


def value_tuples() -> Column:
    """Array of the raw tuple texts of an insert's VALUES clause."""
    body = F.regexp_extract("statement", _INSERT, 3)
    return F.regexp_extract_all(body, F.lit(_TUPLE), 1)


def _readable_values() -> Column:
    """True when an insert has tuples and nothing else but separators; fails the job otherwise."""
    body = F.regexp_extract("statement", _INSERT, 3)
    rest = F.regexp_replace(body, _TUPLE, "")
    message = F.concat(F.lit("unreadable production tuple in "), F.col("file_name"),
                       F.lit(" statement "), F.col("stmt_no").cast("string"), F.lit(": "), F.substring(rest, 1, 200))
    readable = rest.rlike(_BETWEEN_TUPLES) & (F.length(rest) < F.length(body))
    return F.when(readable, F.lit(True)).otherwise(F.raise_error(message))


def _column_list(default: tuple[str, ...]) -> Column:
    raw = F.regexp_extract("statement", _INSERT, 2)
    listed = F.split(F.lower(F.regexp_replace(raw, r"[`\s()]", "")), ",")
    return F.when(raw == "", F.array(*[F.lit(c) for c in default])).otherwise(listed)


def classify_statements(statements: DataFrame, table: str = PRODUCTION_TABLE) -> DataFrame:
    """Each landed statement row with its ``kind`` and production tuple count."""
    kind = statement_kind(table)
    return (statements
            .withColumn("kind", kind)
            .withColumn("tuples", F.when(F.col("kind") == KIND_PRODUCTION,
                                         F.size(value_tuples()).cast("bigint"))
                        .otherwise(F.lit(0).cast("bigint"))))


def parse_production_inserts(statements: DataFrame, table: str = PRODUCTION_TABLE,
                             default_columns: tuple[str, ...] = PRODUCTION_COLUMNS) -> DataFrame:
    """One typed row per value tuple of the inserts into ``table``.

    Values bind to the insert's own column list by name (``log_id`` and other
    extra columns are dropped).  A statement landed twice under the same
    (file_name, stmt_no) yields its rows once, and so does each ``piece`` of a
    long one, where there is such a column.  The job fails through
    ``raise_error`` on a tuple whose values cannot be read as the production
    columns without loss, on text between tuples and on an insert without any.
    """
    pieces = ["piece"] if "piece" in statements.columns else []
    # Each tuple takes its insert's column list along, so the statement is searched once, not per tuple.
    tuples = once(_column_list(default_columns), lambda cols: F.transform(
        value_tuples(), lambda text: F.struct(cols.alias("cols"), text.alias("text"))))
    prod = (statements
            .where(F.when(statement_kind(table) == KIND_PRODUCTION, _readable_values()).otherwise(F.lit(False)))
            .select("file_name", "exported_at", "stmt_no", *pieces, F.posexplode(tuples).alias("tuple_no", "tuple")))
    values = F.transform(F.regexp_extract_all("tuple.text", F.lit(_TOKEN), 0), _unquote)
    row = once(values, lambda vals: F.when(F.size("tuple.cols") == F.size(vals), F.map_from_arrays(F.col("tuple.cols"), vals)))
    # Exploded as an array of one, the typed values are computed once for the check and the result.
    typed = prod.select("file_name", "exported_at", "stmt_no", *pieces, "tuple_no", F.col("tuple.text").alias("tuple_text"),
                        F.explode(F.array(once(row, _typed_values))).alias("v"))
    message = F.concat(F.lit("unreadable production tuple in "), F.col("file_name"),
                       F.lit(" statement "), F.col("stmt_no").cast("string"),
                       F.lit(": ("), F.col("tuple_text"), F.lit(")"))
    checked = typed.where(F.when(F.col("v.unreadable"), F.raise_error(message)).otherwise(F.lit(True)))
    # A statement landed twice is an exact copy, so its tuples repeat whole.
    return (checked
            .select("file_name", F.col("exported_at").cast("timestamp_ntz").alias("exported_at"),
                    "stmt_no", *pieces, "tuple_no", *[f"v.{name}" for name in PRODUCTION_COLUMNS])
            .dropDuplicates(["file_name", "stmt_no", *pieces, "tuple_no"])
            .drop("tuple_no", *pieces))


def _typed_values(row: Column) -> Column:
    """The production columns of a tuple's values by name, and whether one can't be read without loss."""
    raw_date, raw_mine, raw_shift, raw_tons, raw_grade = [F.try_element_at(row, F.lit(name)) for name in PRODUCTION_COLUMNS]
    date = F.when(raw_date.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(raw_date, "yyyy-MM-dd"))
    mine = raw_mine.try_cast("bigint")
    tons = raw_tons.try_cast("decimal(10,2)")
    grade = raw_grade.try_cast("decimal(3,1)")
    unreadable = row.isNull() | date.isNull() | mine.isNull() | raw_shift.isNull() | _lossy(raw_tons, tons) | _lossy(raw_grade, grade)
    return F.struct(date.alias("date"), mine.alias("mine_id"), raw_shift.alias("shift"), tons.alias("tons_extracted"),
                    grade.alias("quality_grade"), unreadable.alias("unreadable"))


def _lossy(raw: Column, typed: Column) -> Column:
    """Whether a written number is unreadable or has more digits than its column."""
    return raw.isNotNull() & ~F.coalesce(raw.try_cast("decimal(38,12)") == typed, F.lit(False))


def _unquote(tok: Column) -> Column:
    """Token text as a value: NULL -> null, quotes removed, '' and \\' -> '."""
    return once(F.regexp_replace(tok, r"^\s+|\s+$", ""), _value_of)


def _value_of(t: Column) -> Column:
    quoted = t.startswith("'") & t.endswith("'") & (F.length(t) >= 2)
    inner = F.regexp_replace(F.substring(t, F.lit(2), F.length(t) - 2), r"''|\\'", "'")
    return (F.when(F.upper(t) == "NULL", F.lit(None).cast("string"))
            .when(quoted, inner)
            .otherwise(t))
