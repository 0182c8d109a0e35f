"""Trip analytics: utilisation, demand, flows, distributions and fits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.geo import cell_center, grid_cell
from ..functions.paths import area_code
from ..functions.timeparse import ntz_micros
from .movement import CHANGE_TRIP_COLUMNS

JITTER_KM = 0.01
MIN_ENERGY_TRIP_KM = 0.1


def vehicle_daily_usage(trips: DataFrame) -> DataFrame:
    """Per plate and arrival date: trips, distance and positive energy drop.

    ``trips`` are extended change trips (with ``to_observed_at``).
    """
    drop = F.col("from_energylevel") - F.col("to_energylevel")
    return trips.groupBy("plate", F.to_date("to_observed_at").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("distance_km"), F.lit(0.0)).alias("total_km"),
        F.coalesce(F.sum(F.when(drop > 0, drop)), F.lit(0)).cast("bigint").alias("energy_used"))


def trip_durations(trips: DataFrame) -> DataFrame:
    """How long and how fast each trip was, from the last sighting at the old position to the first at the new one.

    ``trips`` are extended change trips with ``origin_time="last_seen"``.
    """
    minutes = (ntz_micros("to_observed_at") - ntz_micros("from_observed_at")) / F.lit(60000000.0)
    return (trips.withColumn("minutes", minutes)
            .select("plate", "from_lat", "from_lon", "to_lat", "to_lon", F.col("from_observed_at").alias("left_at"),
                    F.col("to_observed_at").alias("arrived_at"), "minutes", "distance_km",
                    F.when(F.col("minutes") != 0, F.col("distance_km") / (F.col("minutes") / 60)).alias("km_per_hour")))


def hourly_departures(trips: DataFrame) -> DataFrame:
    """Departures by ISO weekday and hour, with the mean per matching date."""
    t = trips.select(L.iso_weekday("time1").alias("weekday"), F.hour("time1").alias("hour"),
                     F.to_date("time1").alias("_d"))
    counts = t.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("departures"))
    days = t.groupBy("weekday").agg(F.count_distinct("_d").alias("days"))
    return (counts.join(days, on="weekday")
            .select("weekday", "hour", "departures", "days",
                    (F.col("departures") / F.col("days")).alias("mean_per_day")))


def _with_cells(trips: DataFrame) -> DataFrame:
    return (trips.filter(F.col("from_lat").isNotNull() & F.col("from_lon").isNotNull()
                         & F.col("to_lat").isNotNull() & F.col("to_lon").isNotNull())
            .withColumns({"from_cell_lat": grid_cell("from_lat"), "from_cell_lon": grid_cell("from_lon"),
                          "to_cell_lat": grid_cell("to_lat"), "to_cell_lon": grid_cell("to_lon")}))


def od_cell_matrix(trips: DataFrame) -> DataFrame:
    """Trip counts and mean distance between ~1 km cells, per part of day."""
    return (_with_cells(trips)
            .withColumn("day_period", L.day_period("from_observed_at"))
            .groupBy("from_cell_lat", "from_cell_lon", "to_cell_lat", "to_cell_lon", "day_period")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("distance_km").alias("mean_km")))


def departure_hotspots(origins: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` origin cells by departures for each day label."""
    cells = (origins.filter(F.col("lat1").isNotNull() & F.col("long1").isNotNull())
             .groupBy("day_label", grid_cell("lat1").alias("cell_lat"), grid_cell("long1").alias("cell_lon"))
             .agg(F.count(F.lit(1)).alias("departures")))
    w = Window.partitionBy("day_label").orderBy(F.col("departures").desc(), "cell_lat", "cell_lon")
    return (cells.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("day_label", "rank", "cell_lat", "cell_lon", "departures",
                    cell_center("cell_lat").alias("center_lat"), cell_center("cell_lon").alias("center_lon")))


def approx_trip_distance_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of distance per area and part of day."""
    t = (trips.filter(F.col("distance_km").isNotNull())
         .select(area_code("to_source_file").alias("area_code"),
                 L.day_period("from_observed_at").alias("day_period"), "distance_km"))
    q = F.percentile_approx("distance_km", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (t.groupBy("area_code", "day_period").agg(q.alias("_q"))
            .select("area_code", "day_period", *[F.col("_q")[i].alias(n) for i, n in
                                                 enumerate(["p25", "p50", "p75", "p95"])]))


def approx_dwell_quantiles(runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Run count and approximate median and 90th percentile dwell per area and hour."""
    r = runs.select(area_code("first_source_file").alias("area_code"),
                    F.hour("first_seen").alias("hour"), "dwell_minutes")
    q = F.percentile_approx("dwell_minutes", [0.5, 0.9], accuracy)
    return (r.groupBy("area_code", "hour").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
            .select("area_code", F.col("hour").cast("int").alias("hour"), "runs",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def jitter_trips(trips: DataFrame, threshold_km: float = JITTER_KM) -> DataFrame:
    """Change trips shorter than ``threshold_km`` (GPS jitter)."""
    return trips.filter(F.col("distance_km") < threshold_km).select(*CHANGE_TRIP_COLUMNS)


def energy_use_per_trip(trips: DataFrame, min_km: float = MIN_ENERGY_TRIP_KM,
                        keep=()) -> DataFrame:
    """Energy drop and drop per km of trips with valid energy and ``distance > min_km``."""
    fe, te = F.col("from_energylevel"), F.col("to_energylevel")
    ok = (fe.between(0, 100) & te.between(0, 100) & (F.col("distance_km") > min_km))
    drop = (fe - te)
    return trips.filter(ok).select(
        "plate", "from_date", "from_time", "to_date", "to_time", "distance_km",
        drop.alias("energy_drop"), (drop / F.col("distance_km")).alias("drop_per_km"), *keep)


def energy_per_km_fit(trips: DataFrame) -> DataFrame:
    """Least-squares line energy_drop = intercept + slope * distance_km per area."""
    rows = (energy_use_per_trip(trips, keep=["to_source_file"])
            .filter(F.col("energy_drop").between(0, 100))
            .select(area_code("to_source_file").alias("area_code"),
                    F.col("distance_km").alias("x"), F.col("energy_drop").cast("double").alias("y")))
    agg = rows.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx"), F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"), F.avg("x").alias("mx"), F.avg("y").alias("my"))
    slope = F.col("cxy") / F.col("vx")
    return (agg.filter(F.col("vx") > 0)
            .select("area_code", "n", slope.alias("slope"),
                    (F.col("my") - slope * F.col("mx")).alias("intercept"),
                    F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
                    .alias("r2")))


def trip_definition_diff(last_seen_trips: DataFrame, change_trips: DataFrame) -> DataFrame:
    """Per plate and day: trip counts under both definitions and their difference."""
    a = last_seen_trips.groupBy("plate", F.to_date("time1").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("last_seen_trips"))
    b = change_trips.groupBy("plate", F.to_date("from_observed_at").alias("trip_date")).agg(
        F.count(F.lit(1)).alias("on_change_trips"))
    j = a.join(b, on=["plate", "trip_date"], how="full_outer")
    ls = F.coalesce("last_seen_trips", F.lit(0)).cast("bigint")
    oc = F.coalesce("on_change_trips", F.lit(0)).cast("bigint")
    return j.select("plate", "trip_date", ls.alias("last_seen_trips"), oc.alias("on_change_trips"),
                    (oc - ls).alias("difference"))
