"""Time parsing and zone conversion as Spark column expressions.

Snapshot rows carry the poll time as two local wall-clock text columns.  They
are parsed into ``TIMESTAMP_NTZ`` values, which have no zone and never shift.
Conversions between a zone's wall clock and an instant are done with
zone-free arithmetic plus ``convert_timezone``, so results do not depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms: a four-digit year and two-digit fields, either
# separator for the date, no spaces.
# ``\z`` is the true end of text (``$`` would also match before a final newline).
LOCAL_TIME_PATTERN = r"^(?:[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_timestamp(date_text, time_text) -> Column:
    """Local date and time text to TIMESTAMP_NTZ, or null when not a valid time.

    Valid means ``yyyy/MM/dd`` or ``yyyy-MM-dd`` plus ``HH:mm:ss``, forming a
    real calendar date and a time from 00:00:00 to 23:59:59.  The strict shape
    check runs first; ``try_cast`` then rejects impossible dates and times.
    """
    text = F.concat(_col(date_text), F.lit(" "), _col(time_text))
    return F.when(text.rlike(LOCAL_TIME_PATTERN), F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"))


def ntz_hours(ts) -> Column:
    """Whole hours from 1970-01-01 00:00 to a TIMESTAMP_NTZ (floor), zone-free.

    ``timestampdiff`` would first cast NTZ to a zoned timestamp and shift
    wall-clock times that fall in the session zone's daylight-saving gap, so
    the value is built from the date and the clock fields instead.
    """
    t = _col(ts)
    return F.unix_date(F.to_date(t)).cast("bigint") * 24 + F.hour(t)


def ntz_micros(ts) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a TIMESTAMP_NTZ value, zone-free."""
    t = _col(ts)
    second_micros = (F.extract(F.lit("SECOND"), t) * 1000000).cast("bigint")
    return (ntz_hours(t) * 60 + F.minute(t)) * 60000000 + second_micros


def ntz_from_micros(micros) -> Column:
    """TIMESTAMP_NTZ from microseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", _col(micros), F.expr(EPOCH_NTZ))


def instant_to_local(instant, zone) -> Column:
    """A TIMESTAMP instant as the wall clock of ``zone`` (TIMESTAMP_NTZ).

    ``unix_micros`` is zone-free, and adding it to the NTZ epoch gives the UTC
    wall clock; ``convert_timezone`` then moves that wall clock to the zone.
    ``zone`` is a zone name or a column of zone names.
    """
    utc_wall = ntz_from_micros(F.unix_micros(_col(instant)))
    zone_col = zone if isinstance(zone, Column) else F.lit(zone)
    return F.convert_timezone(F.lit("UTC"), zone_col, utc_wall)


def local_to_instant(local_ntz, zone, ambiguous: str = "earlier") -> Column:
    """A wall-clock TIMESTAMP_NTZ read in ``zone`` as an instant (TIMESTAMP).

    In a repeated autumn hour the wall clock names two instants;
    ``ambiguous`` picks the ``earlier`` (summer-time) or the ``later``
    (standard-time) one.  The later one is found by reading the wall clock one
    hour on, where it is no longer ambiguous, and stepping back an hour.
    """
    def read(wall):
        # Reads the UTC clock of an instant as the zone's clock; a fixed zone is looked up once, not for every row.
        return F.unix_micros(F.to_utc_timestamp(F.timestamp_micros(wall), zone))

    wall = ntz_micros(local_ntz)
    micros = read(wall)
    if ambiguous == "later":
        hour = F.lit(3600 * 1000000)
        micros = F.greatest(micros, read(wall + hour) - hour)
    elif ambiguous != "earlier":
        raise ValueError("ambiguous must be 'earlier' or 'later'")
    return F.timestamp_micros(micros)


def ymd_text(ts, sep: str = "/") -> Column:
    """Zone-free ``yyyy/MM/dd`` text of a TIMESTAMP_NTZ."""
    t = _col(ts)
    return F.when(t.isNotNull(), F.format_string(f"%04d{sep}%02d{sep}%02d", F.year(t), F.month(t),
                                                 F.dayofmonth(t)))


def hms_text(ts) -> Column:
    """Zone-free ``HH:mm:ss`` text of a TIMESTAMP_NTZ."""
    t = _col(ts)
    return F.when(t.isNotNull(), F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t)))


def minute_key_text(ts) -> Column:
    """Zone-free ``yyyy_MM_dd_HH_mm`` text of a TIMESTAMP_NTZ (snapshot file names)."""
    t = _col(ts)
    return F.when(t.isNotNull(), F.format_string(
        "%04d_%02d_%02d_%02d_%02d", F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t)))
