"""Time annotations of last-seen trips and the daily trip summary.

Trips are labelled by the 8-hour bin of their origin time (00:00, 08:00,
16:00), the part of day of the origin time itself, and a day label without a
year (``Nov 3``).  The labelled origins feed the daily summary that the map
layout places on the map.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.timeparse import ntz_from_micros, ntz_micros

# Anchor point of the time labels on the map (latitude, longitude).
LABEL_ANCHOR = (49.307515, -123.251125)
# Partial first and last days of the collection period, left out of summaries.
DEFAULT_EXCLUDED_DAYS = ("Oct 26", "Nov 24")

ANNOTATION_COLUMNS = ["binned_time", "binned_day_time", "label_lat", "label_lon",
                      "day_period_label", "day_period", "day_label"]
ORIGIN_COLUMNS = ["plate", "lat1", "long1", "time1", "day_period", "day_label",
                  "label_lat", "label_lon"]


def bin_time(trips: DataFrame, hours: int = 8) -> DataFrame:
    """Add ``binned_time``: ``time1`` floored to its bin (null stays null)."""
    return trips.withColumn("binned_time", L.floor_to_hours("time1", hours))


def bin_label(binned: DataFrame, hours: int = 8) -> DataFrame:
    """Add ``binned_day_time`` such as ``Nov 3 16:00 - 00:00``."""
    return binned.withColumn("binned_day_time", L.bin_label("binned_time", hours))


def day_period(trips: DataFrame) -> DataFrame:
    """Add ``day_period`` from the hour of ``time1`` (not of its bin)."""
    return trips.withColumn("day_period", L.day_period("time1"))


def day_labels(binned: DataFrame) -> DataFrame:
    """Add ``day_label`` (``Nov 3``) and ``day_period_label`` (``Nov 03``)."""
    return (binned.withColumn("day_label", L.day_label("binned_time"))
            .withColumn("day_period_label", L.padded_day_label("binned_time")))


def annotate(trips: DataFrame, anchor: tuple[float, float] = LABEL_ANCHOR, hours: int = 8) -> DataFrame:
    """All labels of the trip-origin and time-annotation layers, in one projection."""
    out = day_labels(day_period(bin_label(bin_time(trips, hours), hours)))
    return out.withColumns({"label_lat": F.lit(float(anchor[0])), "label_lon": F.lit(float(anchor[1]))})


def time_annotations(annotated: DataFrame) -> DataFrame:
    """Distinct (bin, bin label, anchor, labels, period) rows; nulls equal."""
    return annotated.select(*ANNOTATION_COLUMNS).distinct()


def trip_origins(annotated: DataFrame) -> DataFrame:
    """One labelled origin point per trip."""
    return annotated.select(*ORIGIN_COLUMNS)


def exclude_days(origins: DataFrame, labels: Sequence[str] = DEFAULT_EXCLUDED_DAYS) -> DataFrame:
    """Drop rows whose ``day_label`` is one of ``labels``; null labels stay."""
    hit = F.col("day_label").isin(list(labels)) if labels else F.lit(False)
    return origins.filter(~F.coalesce(hit, F.lit(False)))


def mean_time(ts: str):
    """Mean of a TIMESTAMP_NTZ column, truncated to whole microseconds.

    Summed as decimal microseconds (a long sum would overflow after a few
    thousand rows) and divided by the number of non-null values.
    """
    total = F.sum(ntz_micros(ts).cast("decimal(38,0)"))
    return ntz_from_micros(F.call_function("div", total, F.count(ts)).cast("bigint"))


def daily_summary(origins: DataFrame, by: Sequence[str] = (), day_col: str = "day_label") -> DataFrame:
    """Per ``by`` and day label: trip count (all rows) and mean origin time."""
    return origins.groupBy(*by, day_col).agg(mean_time("time1").alias("average_time"),
                                             F.count(F.lit(1)).alias("count"))
