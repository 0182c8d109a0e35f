"""Physical parking spots: positions that differ only by GPS jitter.

Positions closer than 10 m belong together, and so do chains of them.  To
find the links without comparing all positions, the earth's surface is cut
into cubes so small that positions of one cube are always linked.  Only
cubes at most two steps apart are compared, and what remains is to connect
cubes, which are far fewer than positions.  Cubes work alike at the poles
and across the date line.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from .graph import connected_components
from .sequence import SEGMENT_COL, previous_row, time_segment
from .sightings import SIGHTING_ORDER

SPOT_KM = 0.01
# The diagonal of a cube is just below the spot distance.
CUBE_KM = SPOT_KM / 1.75
# Positions closer than a spot lie at most so many cubes apart along each axis.
REACH = 2
BLOCK = 8
# Cubes along the earth's diameter, and some to spare; its third power, halved, fits a bigint.
_CUBES = 2 * math.ceil(EARTH_RADIUS_KM / CUBE_KM) + 8


def _cube(x, y, z):
    return (x * _CUBES + y + _CUBES // 2) * _CUBES + z + _CUBES // 2


def _neighbours(cubes: DataFrame) -> DataFrame:
    """Pairs (a, b) of cubes at most ``REACH`` steps apart along each axis, each pair once.

    Cubes meet in blocks ``BLOCK`` cubes wide.  One side of a pair goes to all
    blocks within its reach, which is one for most cubes and eight at most.
    """
    block = lambda c, step=0: F.floor((F.col(c) + step) / BLOCK)
    home = cubes.select(F.col("cube").alias("b"), *(F.col(c).alias(f"{c}_b") for c in "xyz"), *(block(c).alias(f"block_{c}") for c in "xyz"))
    guests = cubes
    for c in "xyz":
        guests = guests.withColumn(f"block_{c}", F.explode(F.array_distinct(F.array(block(c, -REACH), block(c, REACH)))))
    return (guests.join(home, on=[f"block_{c}" for c in "xyz"])
            .filter(F.col("cube") < F.col("b"))
            .filter(" and ".join(f"abs({c} - {c}_b) <= {REACH}" for c in "xyz"))
            .select(F.col("cube").alias("a"), "b"))


def parking_spots(sightings: DataFrame) -> DataFrame:
    """The spot of every distinct position: (lat, lon, spot_lat, spot_lon, positions).

    A spot is named by its position with the smallest latitude, then the
    smallest longitude; ``positions`` counts its positions.  Sightings without
    both coordinates are left out.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    along = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    positions = (sightings.filter("lat is not null and lon is not null").select("lat", "lon").distinct()
                 .select("lat", "lon", *(F.floor(v * (EARTH_RADIUS_KM / CUBE_KM)).alias(c) for c, v in along.items()))
                 .withColumn("cube", _cube(F.col("x"), F.col("y"), F.col("z"))))
    cubes = positions.select("x", "y", "z", "cube").distinct()
    near = _neighbours(cubes)
    left = positions.select(F.col("cube").alias("a"), F.col("lat").alias("lat_a"), F.col("lon").alias("lon_a"))
    right = positions.select(F.col("cube").alias("b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"))
    links = (near.join(left, on="a").join(right, on="b")
             .filter(haversine_km("lat_a", "lon_a", "lat_b", "lon_b") < SPOT_KM).select("a", "b").distinct())
    joined = connected_components(links).select(F.col("node").alias("cube"), "component")
    placed = positions.join(joined, on="cube", how="left").select("lat", "lon", F.coalesce("component", "cube").alias("spot"))
    spots = placed.groupBy("spot").agg(F.min(F.struct("lat", "lon")).alias("first"), F.count(F.lit(1)).alias("positions"))
    return placed.join(spots, on="spot").select("lat", "lon", F.col("first.lat").alias("spot_lat"),
                                                F.col("first.lon").alias("spot_lon"), "positions")


def clean_trips(sightings: DataFrame) -> DataFrame:
    """Trips between parking spots, one per pair of consecutive sightings of a vehicle in different spots.

    Vehicles are told apart by ``id``, so shared or misspelt plates make no
    trips; nor do moves within a spot or sightings without coordinates.  Energy
    outside 0 to 100 is null.  Only sightings whose position changed are joined
    with their spots, so long stays cost nothing there.
    """
    placed = sightings.filter("lat is not null and lon is not null")
    spots = parking_spots(placed).select("lat", "lon", F.struct("spot_lat", "spot_lon").alias("spot"))
    seen = placed.select("id", "plate", "lat", "lon", "energyLevel", *SIGHTING_ORDER).withColumn(SEGMENT_COL, time_segment("observed_at", 1))
    # With all columns in the values, both branches of the look-back read the same columns and share one shuffle.
    moved = (previous_row(seen, ["id"], SIGHTING_ORDER, ["plate", "lat", "lon", "energyLevel", *SIGHTING_ORDER])
             .filter((F.col("_prev.lat") != F.col("lat")) | (F.col("_prev.lon") != F.col("lon")))
             .select("id", "plate", F.col("_prev.lat").alias("lat1"), F.col("_prev.lon").alias("lon1"), "lat", "lon",
                     F.col("_prev.observed_at").alias("left_at"), F.col("observed_at").alias("arrived_at"),
                     F.col("_prev.energyLevel").alias("energy1"), F.col("energyLevel").alias("energy2")))
    origins = spots.select(F.col("lat").alias("lat1"), F.col("lon").alias("lon1"), F.col("spot").alias("origin"))
    trips = moved.join(origins, on=["lat1", "lon1"]).join(spots, on=["lat", "lon"]).filter("origin <> spot")
    energy = lambda c: F.when(F.col(c).between(0, 100), F.col(c)).cast("int")
    return trips.select(
        "id", "plate", F.col("origin.spot_lat").alias("from_lat"), F.col("origin.spot_lon").alias("from_lon"),
        F.col("spot.spot_lat").alias("to_lat"), F.col("spot.spot_lon").alias("to_lon"), "left_at", "arrived_at",
        energy("energy1").alias("from_energylevel"), energy("energy2").alias("to_energylevel"),
        haversine_km("origin.spot_lat", "origin.spot_lon", "spot.spot_lat", "spot.spot_lon").alias("distance_km"))
