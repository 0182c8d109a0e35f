"""Map labels: 8-hour bins, parts of day and day labels, built zone-free."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Parts of day by hour of the origin time: [start hour, end hour) and name.
DAY_PERIODS = [(0, 12, "Morning"), (12, 18, "Afternoon"), (18, 24, "Night")]


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def month_abbrev(ts) -> Column:
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    return F.element_at(names, F.month(_c(ts)))


def floor_to_hours(ts, hours: int = 8) -> Column:
    """Floor a TIMESTAMP_NTZ to its ``hours``-wide bin starting at midnight."""
    if 24 % hours:
        raise ValueError("hours must divide 24")
    t = _c(ts)
    midnight = F.to_date(t).cast("timestamp_ntz")
    return F.timestamp_add("HOUR", F.floor(F.hour(t) / hours).cast("int") * hours, midnight)


def bin_label(binned, hours: int = 8) -> Column:
    """``Nov 3 16:00 - 00:00``: month, unpadded day, bin start and end."""
    b = _c(binned)
    end = F.timestamp_add("HOUR", F.lit(hours), b)
    return F.when(b.isNotNull(), F.concat(
        day_label(b), F.lit(" "), F.format_string("%02d:%02d", F.hour(b), F.minute(b)), F.lit(" - "),
        F.format_string("%02d:%02d", F.hour(end), F.minute(end))))


def day_label(ts) -> Column:
    """``Nov 3``: month abbreviation and unpadded day of month."""
    t = _c(ts)
    return F.concat(month_abbrev(t), F.lit(" "), F.dayofmonth(t).cast("string"))


def padded_day_label(ts) -> Column:
    """``Nov 03``: month abbreviation and two-digit day of month."""
    t = _c(ts)
    return F.concat(month_abbrev(t), F.lit(" "), F.lpad(F.dayofmonth(t).cast("string"), 2, "0"))


def day_period(ts) -> Column:
    """Morning (0-11), Afternoon (12-17) or Night (18-23); null stays null."""
    h = F.hour(_c(ts))
    expr = None
    for lo, hi, name in DAY_PERIODS:
        cond = (h >= lo) & (h < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def iso_weekday(ts) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(_c(ts)) + 1
