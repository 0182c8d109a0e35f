"""Snapshot file names: ``inbox/<area_code>/fleet_yyyy_MM_dd_HH_mm.csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FILE_MINUTE_PATTERN = r"fleet_([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})\.csv$"


def area_code(source_file) -> Column:
    """The folder after ``inbox/`` (text up to the next slash), or null."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    code = F.regexp_extract(c, r"(^|/)inbox/([^/]*)/", 2)
    return F.when(code != "", code)


def file_minute(source_file, pattern: str = FILE_MINUTE_PATTERN) -> Column:
    """The poll minute in a snapshot file name as TIMESTAMP_NTZ, null if none.

    Names whose digits do not form a real minute (month 13, 25:00) give null.
    """
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    parts = [F.regexp_extract(c, pattern, i) for i in range(1, 6)]
    text = F.concat(parts[0], F.lit("-"), parts[1], F.lit("-"), parts[2], F.lit(" "),
                    parts[3], F.lit(":"), parts[4], F.lit(":00"))
    return F.when(c.rlike(pattern), text.try_cast("timestamp_ntz"))


def snapshot_path(area, minute_key) -> Column:
    """``inbox/<area>/fleet_<yyyy_MM_dd_HH_mm>.csv`` from its two parts."""
    a = F.col(area) if isinstance(area, str) else area
    m = F.col(minute_key) if isinstance(minute_key, str) else minute_key
    return F.concat(F.lit("inbox/"), a, F.lit("/fleet_"), m, F.lit(".csv"))
