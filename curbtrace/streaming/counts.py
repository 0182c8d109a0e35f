"""Streaming counts kept current as files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.paths import area_code
from ..functions.timeparse import local_to_instant
from ..operators.sightings import sightings
from .sinks import run_batches, write_batch
from .trips import trips_stream

COLLECTOR_ZONE = "America/Los_Angeles"


def daily_trip_counts(trips: DataFrame) -> DataFrame:
    """Trips and distance per (area of arrival, day of departure)."""
    t = trips.select(area_code("to_source_file").alias("area_code"),
                     F.to_date("from_observed_at").alias("day"), "distance_km")
    return t.groupBy("area_code", "day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("total_km"))


def start_daily_trips_stream(raw_stream: DataFrame, out_root: str, checkpoint: str,
                             available_now: bool = True, processing_time: str = "5 minutes"):
    """Detect trips and keep their daily counts current with every batch.

    Each batch adds its trips to ``<out_root>/trips`` and its own counts to
    ``<out_root>/daily_trips``; ``read_daily_trips`` adds the counts up.
    """
    def write(trips: DataFrame, batch_id: int) -> None:
        trips = trips.persist()
        write_batch(trips, f"{out_root}/trips", batch_id)
        write_batch(daily_trip_counts(trips), f"{out_root}/daily_trips", batch_id)
        trips.unpersist()

    return run_batches(trips_stream(raw_stream), write, checkpoint, available_now, processing_time, stateful=True)


def read_daily_trips(spark: SparkSession, out_root: str) -> DataFrame:
    """Trips and distance per area and day over all batches so far."""
    return (spark.read.parquet(f"{out_root}/daily_trips").groupBy("area_code", "day")
            .agg(F.sum("trips").alias("trips"), F.sum("total_km").alias("total_km")))


def availability_windows(raw_stream: DataFrame, window: str = "15 minutes",
                         lateness: str = "2 hours", zone: str = COLLECTOR_ZONE) -> DataFrame:
    """Distinct vehicle ids per area in tumbling event-time windows.

    Event time is the local observation time read in ``zone``.  The
    watermark trails the largest event time by ``lateness``; a window is
    emitted once (append mode) when the watermark passes its end, and rows
    behind the watermark are dropped.  The distinct count keeps the set of
    ids of each open window in the state store (bounded by the fleet of one
    area).
    """
    s = (sightings(raw_stream)
         .select(area_code("source_file").alias("area_code"), "id",
                 local_to_instant(F.col("observed_at"), zone, "later").alias("event_time"))
         .withWatermark("event_time", lateness))
    return (s.groupBy("area_code", F.window("event_time", window).alias("w"))
            .agg(F.size(F.collect_set("id")).cast("bigint").alias("distinct_ids"))
            .select("area_code", F.col("w.start").alias("window_start"), "distinct_ids"))


def start_availability_stream(raw_stream: DataFrame, out_path: str, checkpoint: str,
                              available_now: bool = True, processing_time: str = "5 minutes"):
    """Append each availability window to ``out_path`` once it is closed."""
    return run_batches(availability_windows(raw_stream), lambda df, bid: write_batch(df, out_path, bid), checkpoint,
                       available_now, processing_time, stateful=True)
