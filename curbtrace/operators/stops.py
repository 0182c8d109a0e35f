"""Trips by last sighting.

A *stop* is a distinct (plate, lat, lon) with the latest time the vehicle was
seen there, over all history.  Each plate's stops are numbered by that time
and consecutive stops are paired into trips.  Because a stop keeps only its
latest visit, a vehicle that returns to an exact earlier position erases the
older visit (A, B, A gives the single trip B to A), and ``time2`` is the last
sighting at the destination, so ``time2 - time1`` is not a trip duration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sequence import SEGMENT_COL, previous_row, row_number_in_order, time_segment

STOP_ORDER = ["last_time", "lat", "lon"]
TRIP_COLUMNS = ["plate", "lat1", "long1", "lat2", "long2", "time1", "time2"]


def last_seen(sightings: DataFrame, keys=("plate",), coord_type: str = "double") -> DataFrame:
    """One row per (keys, lat, lon) with ``last_time``, the latest ``observed_at``.

    Coordinates compare exactly as ``coord_type`` (``float`` first rounds to
    32 bits, merging sub-metre jitter); nulls group together.  Partial
    aggregation collapses repeated parked sightings before the shuffle.
    """
    df = sightings
    if coord_type == "float":
        df = df.withColumn("lat", F.col("lat").cast("float")).withColumn("lon", F.col("lon").cast("float"))
    return df.groupBy(*keys, "lat", "lon").agg(F.max("observed_at").alias("last_time"))


def rank_stops(stops: DataFrame, keys=("plate",), segment_hours: int = 24) -> DataFrame:
    """Add ``row_num``: 1..n per vehicle by ``last_time``, ``lat``, ``lon`` (nulls first)."""
    seg = stops.withColumn(SEGMENT_COL, time_segment("last_time", segment_hours))
    return row_number_in_order(seg, list(keys), STOP_ORDER).drop(SEGMENT_COL)


def pair_stops(stops: DataFrame, keys=("plate",), segment_hours: int = 24) -> DataFrame:
    """Pair each stop with the vehicle's next stop: n stops give n - 1 trips.

    Equivalent to the self-join of numbered stops on ``row_num + 1`` but
    needs no join of the big side with itself: the previous stop is taken
    with an ordered window (split by time segment, see ``sequence``).
    """
    seg = stops.withColumn(SEGMENT_COL, time_segment("last_time", segment_hours))
    with_prev = previous_row(seg, list(keys), STOP_ORDER, ["lat", "lon", "last_time"], out="_prev")
    return (with_prev.filter(F.col("_prev").isNotNull())
            .select(*keys,
                    F.col("_prev.lat").alias("lat1"), F.col("_prev.lon").alias("long1"),
                    F.col("lat").alias("lat2"), F.col("lon").alias("long2"),
                    F.col("_prev.last_time").alias("time1"), F.col("last_time").alias("time2")))


def trips_last_seen(sightings: DataFrame, coord_type: str = "double",
                    segment_hours: int = 24) -> DataFrame:
    """Last-seen trips of every plate from valid sightings."""
    return pair_stops(last_seen(sightings, coord_type=coord_type), segment_hours=segment_hours)


def sort_trips(trips: DataFrame) -> DataFrame:
    """Output order: plate (binary), time1, lat1, long1, ascending, nulls first."""
    return trips.orderBy(F.col("plate").asc_nulls_first(), F.col("time1").asc_nulls_first(),
                         F.col("lat1").asc_nulls_first(), F.col("long1").asc_nulls_first())
