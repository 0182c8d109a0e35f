"""Map layout of daily series: points, extent, axis lines and ticks.

A daily series (one row per day: count and mean time) is drawn inside a map
rectangle: days are spaced evenly from west to east in order of their mean
time, and counts are scaled from zero at the south edge to the series' peak
at the north edge.  Axis lines and ticks are placed from the series' extent.

Every operator takes ``by``, a list of key columns; each key gets its own
series (per area, per vehicle).  With ``by=[]`` the whole input is one series,
which is small by construction (one row per day).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .annotate import DEFAULT_EXCLUDED_DAYS, daily_summary, exclude_days

# Default map rectangle of the data layer (degrees).
DEFAULT_BOX = {"west": -123.267230, "east": -123.178223, "south": 49.284663, "north": 49.328426}


def _num(x) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def _series(by: Sequence[str]) -> Window:
    return Window.partitionBy(*by)


def spread_x(series: DataFrame, west=DEFAULT_BOX["west"], east=DEFAULT_BOX["east"],
             by: Sequence[str] = (), order: Sequence[str] = ("average_time", "day_label")) -> DataFrame:
    """Add ``longitude``: rank r of n by ``order``, ``west + (r-1) * ((east-west)/(n-1))``.

    The last point is exactly ``east``; a single point sits at ``west``.
    """
    w, e = _num(west), _num(east)
    rank = F.row_number().over(_series(by).orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    n = F.count(F.lit(1)).over(_series(by))
    step = (e - w) / F.greatest(n - 1, F.lit(1))
    lon = (F.when(n == 1, w).when(rank == n, e).otherwise(w + (rank - 1) * step))
    return series.withColumn("longitude", lon)


def scale_y(series: DataFrame, south=DEFAULT_BOX["south"], north=DEFAULT_BOX["north"],
            by: Sequence[str] = ()) -> DataFrame:
    """Add ``latitude = south + (count / max_count) * (north - south)``."""
    s, n = _num(south), _num(north)
    peak = F.max("count").over(_series(by))
    ratio = F.col("count") / F.when(peak != 0, peak)
    return series.withColumn("latitude", s + ratio * (n - s))


def lay_out(summary: DataFrame, box=None, by: Sequence[str] = (),
            order: Sequence[str] = ("average_time", "day_label")) -> DataFrame:
    """Spread, scale and tag a daily summary; ``box`` values may be columns."""
    b = dict(DEFAULT_BOX if box is None else box)
    out = spread_x(summary, b["west"], b["east"], by, order)
    out = scale_y(out, b["south"], b["north"], by)
    return out.withColumn("trips_dummy_variable", F.lit("Trips"))


def data_layer(origins: DataFrame, box=None, exclude: Sequence[str] = DEFAULT_EXCLUDED_DAYS,
               by: Sequence[str] = ()) -> DataFrame:
    """Daily trip counts as points inside a map rectangle."""
    summary = daily_summary(exclude_days(origins, exclude), by)
    return lay_out(summary, box, by).select(
        *by, "day_label", "average_time", "count", "longitude", "latitude", "trips_dummy_variable")


def series_extent(layer: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Coordinate ranges, peak count and number of distinct days per series."""
    return layer.groupBy(*by).agg(
        F.min("longitude").alias("x_min"), F.max("longitude").alias("x_max"),
        F.min("latitude").alias("y_min"), F.max("latitude").alias("y_max"),
        F.max("count").alias("max_count"), F.count_distinct("day_label").alias("n_days"))


def x_ticks(layer: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One unlabelled tick per day at the series' lowest latitude, by longitude."""
    y_min = F.min("latitude").over(_series(by))
    return (layer.select(*by, "longitude", y_min.alias("latitude"),
                         F.lit(None).cast("bigint").alias("label"))
            .orderBy(*by, "longitude"))


def y_ticks(extent: DataFrame, n: int = 6, by: Sequence[str] = ()) -> DataFrame:
    """``n`` evenly spaced latitudes from y_min to y_max at x_min (last exactly y_max)."""
    if n < 2:
        raise ValueError("n must be at least 2")
    i = F.col("tick")
    lat = (F.when(i == n - 1, F.col("y_max"))
           .otherwise(F.col("y_min") + i * ((F.col("y_max") - F.col("y_min")) / F.lit(n - 1))))
    return (extent.select(*by, "x_min", "y_min", "y_max",
                          F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("tick"))
            .select(*by, F.col("tick").cast("int").alias("tick"),
                    F.col("x_min").alias("longitude"), lat.alias("latitude")))


def level_means(layer: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean count at each distinct latitude of the series."""
    return layer.groupBy(*by, "latitude").agg(F.avg("count").alias("mean_count"))


def nearest_value_join(ticks: DataFrame, levels: DataFrame, by: Sequence[str] = (),
                       value: str = "mean_count") -> DataFrame:
    """Label each tick with ``value`` of the level nearest in latitude.

    An as-of lookup without pairing every tick with every level: ticks and
    levels are merged in latitude order, and each tick takes the closest
    level at or below it and the closest above it; the nearer wins and a tie
    goes to the lower level.  The label is truncated toward zero.
    """
    t = ticks.withColumn("_kind", F.lit(1)).withColumn("_level", F.lit(None).cast(
        "struct<lat:double,v:double>"))
    lv = levels.select(*by, F.col("latitude"), F.lit(0).alias("_kind"),
                       F.struct(F.col("latitude").alias("lat"),
                                F.col(value).cast("double").alias("v")).alias("_level"))
    merged = t.unionByName(lv, allowMissingColumns=True)
    ordered = _series(by).orderBy("latitude", "_kind")
    below = F.last("_level", ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    above = F.first("_level", ignorenulls=True).over(
        ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    m = merged.withColumn("_below", below).withColumn("_above", above).filter(F.col("_kind") == 1)
    lat = F.col("latitude")
    d_below = F.abs(F.col("_below.lat") - lat)
    d_above = F.abs(F.col("_above.lat") - lat)
    pick = (F.when(F.col("_below").isNull(), F.col("_above.v"))
            .when(F.col("_above").isNull(), F.col("_below.v"))
            .when(d_below <= d_above, F.col("_below.v"))
            .otherwise(F.col("_above.v")))
    keep = [c for c in ticks.columns]
    return m.select(*keep, pick.cast("bigint").alias("label"))


def axis_ticks(layer: DataFrame, n: int = 6, by: Sequence[str] = ()) -> DataFrame:
    """Vertical-axis ticks labelled with the nearest observed daily count."""
    ticks = y_ticks(series_extent(layer, by), n, by)
    return nearest_value_join(ticks, level_means(layer, by), by)


def axis_lines(extent: DataFrame, x_margin: float = 0.005, y_margin: float = 0.005,
               by: Sequence[str] = ()) -> DataFrame:
    """A horizontal segment at y_min and a vertical one at x_min, each extended."""
    x_min, x_max, y_min, y_max = (F.col(c) for c in ("x_min", "x_max", "y_min", "y_max"))
    horizontal = F.struct((x_min - x_margin).alias("x1"), y_min.alias("y1"),
                          (x_max + x_margin).alias("x2"), y_min.alias("y2"))
    vertical = F.struct(x_min.alias("x1"), (y_min - y_margin).alias("y1"),
                        x_min.alias("x2"), (y_max + y_margin).alias("y2"))
    return extent.select(*by, F.inline(F.array(horizontal, vertical)))
