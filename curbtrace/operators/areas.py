"""Many series in one job: daily summaries and map layers per area or vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import labels as L
from . import layout as LY
from .annotate import DEFAULT_EXCLUDED_DAYS, daily_summary, exclude_days, mean_time
from .movement import CHANGE_TRIP_COLUMNS, position_starts, trips_from_starts
from .sightings import with_area
from .stops import last_seen, pair_stops

AREA_TRIP_KEYS = ("area_code", "plate")


def area_trips(sightings: DataFrame) -> DataFrame:
    """Last-seen trips per (area, plate): a vehicle's stops in one area only."""
    stops = last_seen(with_area(sightings), keys=AREA_TRIP_KEYS)
    return pair_stops(stops, keys=AREA_TRIP_KEYS)


def area_change_trips(sightings: DataFrame, segment_hours: int = 6) -> DataFrame:
    """Change trips detected per (area, plate).

    Each area's sightings of a vehicle are walked on their own, so a vehicle
    that is relocated between service areas yields no trip across areas.
    """
    found = position_starts(with_area(sightings), AREA_TRIP_KEYS, segment_hours=segment_hours)
    return trips_from_starts(found).select("area_code", *CHANGE_TRIP_COLUMNS)


def daily_summary_by_area(sightings: DataFrame, areas: DataFrame) -> DataFrame:
    """Per service area and date: trip count and mean origin time.

    Area codes missing from ``areas`` are left out (inner join with the small
    area table).
    """
    trips = area_trips(sightings).join(areas.select("area_id", "area_code"), on="area_code")
    binned = trips.withColumn("_bin", L.floor_to_hours("time1", 8))
    return (binned.groupBy("area_id", F.to_date("time1").alias("trip_date"),
                           L.day_label("_bin").alias("day_label"))
            .agg(mean_time("time1").alias("average_time"), F.count(F.lit(1)).alias("count")))


def data_layer_by_area(summary: DataFrame, areas: DataFrame) -> DataFrame:
    """Each area's series, minus its first and last date, in its own rectangle."""
    w = Window.partitionBy("area_id")
    inner = (summary.withColumn("_first", F.min("trip_date").over(w))
             .withColumn("_last", F.max("trip_date").over(w))
             .filter((F.col("trip_date") != F.col("_first")) & (F.col("trip_date") != F.col("_last")))
             .drop("_first", "_last")
             .join(areas.select("area_id", "west", "east", "south", "north"), on="area_id"))
    box = {k: F.col(k) for k in ("west", "east", "south", "north")}
    laid = LY.lay_out(inner, box, by=["area_id"], order=("average_time", "day_label", "trip_date"))
    return laid.select("area_id", "trip_date", "day_label", "average_time", "count",
                       "longitude", "latitude", "trips_dummy_variable")


def axis_ticks_by_area(layer: DataFrame, n: int = 6) -> DataFrame:
    """Six labelled vertical-axis ticks per area."""
    return (LY.axis_ticks(layer, n, by=["area_id"])
            .select("area_id", "tick", "longitude", "latitude", "label"))


def data_layer_by_plate(origins: DataFrame, box=None,
                        exclude=DEFAULT_EXCLUDED_DAYS) -> DataFrame:
    """Per-vehicle daily series in one shared rectangle."""
    summary = daily_summary(exclude_days(origins, exclude), by=["plate"])
    return LY.lay_out(summary, box, by=["plate"]).select(
        "plate", "day_label", "average_time", "count", "longitude", "latitude", "trips_dummy_variable")
