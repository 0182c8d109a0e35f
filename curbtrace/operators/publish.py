"""Trip counts that are safe or small enough to publish.

``public_release`` hides single vehicles: a flow between two cells appears
only if enough vehicles share it, and coarser cells are tried until they do.
``map_tiles`` counts trip origins per web map tile at every zoom level.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.geo import grid_cell
from ..session import checkpoint_root

MIN_VEHICLES = 5
COARSEST_LEVEL = 10
MAX_ZOOM = 18
# Web map tiles end here, north and south, where the map becomes a square.
MAX_TILE_LATITUDE = 85.0511

_CELLS = {"from_cell_lat": "lat1", "from_cell_lon": "long1", "to_cell_lat": "lat2", "to_cell_lon": "long2"}


def public_release(binned: DataFrame, min_vehicles: int = MIN_VEHICLES, coarsest: int = COARSEST_LEVEL) -> DataFrame:
    """Trips per time bin and pair of cells, each shared by ``min_vehicles`` vehicles or more.

    ``binned`` has last-seen trips with ``binned_time``; those without all
    coordinates are left out.  Each level doubles the cells' sides and takes
    only the trips that no finer level published; what the ``coarsest`` level
    leaves is withheld.  Plates differing in case or outer white space are one
    vehicle; a missing plate counts for none.

    Trips are reduced to one row per vehicle and flow before the first level.
    What a level leaves is checkpointed, so plans stay short and a level reads
    only the trips that are still to be published.
    """
    checkpoint_root(binned.sparkSession)
    plate = F.upper(F.regexp_replace("plate", r"(?U)^\s+|\s+$", ""))
    flow = ["binned_time", *_CELLS]
    left = (binned.dropna(subset=list(_CELLS.values()))
            .select("binned_time", plate.alias("vehicle"), *(grid_cell(c).alias(cell) for cell, c in _CELLS.items()), F.lit(1).alias("trips")))
    published = []
    for level in range(coarsest + 1):
        # Clustered by flow and vehicle in one shuffle after a partial sum; the window adds up a flow's vehicles.
        vehicles = left.groupBy(*flow, "vehicle").agg(F.sum("trips").alias("trips"))
        counted = vehicles.withColumn("vehicles", F.count("vehicle").over(Window.partitionBy(*flow))).checkpoint()
        published.append(counted.filter(F.col("vehicles") >= min_vehicles).groupBy(*flow)
                         .agg(F.sum("trips").alias("trips"), F.first("vehicles").alias("vehicles"))
                         .select("binned_time", F.lit(level).alias("level"), *_CELLS, "trips", "vehicles"))
        left = (counted.filter(F.col("vehicles") < min_vehicles)
                .select("binned_time", "vehicle", "trips", *(F.shiftright(c, 1).alias(c) for c in _CELLS)))
    return reduce(DataFrame.union, published)


def map_tiles(binned: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Trip origins per zoom level, map tile and time bin.

    Origins off the square map, or without coordinates, are left out at every
    level.  Trips are counted at the finest zoom first; a tile's number there,
    shifted right, is that of the tile around it at a coarser zoom.
    """
    lat, side = F.radians("lat1"), float(2 ** max_zoom)
    x = F.floor((F.col("long1") + 180) / 360 * side)
    y = F.floor((1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2 * side)
    on_map = F.col("lat1").between(-MAX_TILE_LATITUDE, MAX_TILE_LATITUDE) & (F.col("long1") >= -180) & (F.col("long1") < 180)
    finest = (binned.filter(on_map).groupBy(x.alias("x"), y.alias("y"), "binned_time").agg(F.count(F.lit(1)).alias("n")))
    zooms = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    up = F.lit(max_zoom) - F.col("zoom")
    tile = lambda c: F.call_function("shiftright", F.col(c), up)
    return (zooms.groupBy("zoom", tile("x").alias("tile_x"), tile("y").alias("tile_y"), "binned_time")
            .agg(F.sum("n").alias("trips")))
