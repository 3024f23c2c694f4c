"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reading time as devices send it: date, a space or 'T', time, an optional
# fraction of up to six digits and an optional '+hh:mm' or 'Z' offset.
READING_TS_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
    r"(?:Z|\+\d{2}:\d{2})?$"
)

# The four status values a sensor may report, written exactly.
SENSOR_STATUSES = ("active", "idle", "maintenance", "breakdown")

# Shift names in current production.
SHIFTS = ("Day", "Night")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_reading_ts(c: str | Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a device reading, null when unreadable.

    The offset, when present, is dropped rather than applied: the written
    local time is the reading time.
    """
    text = F.trim(col_of(c))
    # In a readable time, only the offset has a 'Z' or '+'.
    wall = F.substring_index(F.substring_index(text, "Z", 1), "+", 1)
    return F.when(text.rlike(READING_TS_PATTERN), wall.try_cast("timestamp_ntz"))


def parse_decimal_text(c: str | Column, precision: int = 18, scale: int = 4) -> Column:
    """Trimmed decimal text as DECIMAL, null for null, empty, 'NA' or junk."""
    return F.trim(col_of(c)).try_cast(f"decimal({precision},{scale})")


def clamp_at_zero(c: str | Column) -> Column:
    """The greater of the value and 0; null stays null."""
    x = col_of(c)
    return F.when(x < 0, F.lit(0)).otherwise(x)


def normalise_shift(c: str | Column) -> Column:
    """'day', 'NIGHT', 'Night ' and the like become 'Day' or 'Night'."""
    return F.initcap(F.lower(F.trim(col_of(c))))


def tidy_status(c: str | Column) -> Column:
    """Trim and write with a capital first letter ('ACTIVE ' -> 'Active')."""
    t = F.trim(col_of(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def month_of(c: str | Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(col_of(c), "yyyy-MM")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as DOUBLE when den > 0, else null."""
    n, d = col_of(num), col_of(den)
    return F.when(d > 0, n.cast("double") / d.cast("double"))


def plain_mean(c: str | Column) -> Column:
    """Mean of the non-null values as DOUBLE, summed exactly before dividing."""
    x = col_of(c)
    return F.sum(x).cast("double") / F.nullif(F.count(x), F.lit(0))
