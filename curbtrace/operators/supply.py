"""Supply: where and when vehicles were missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import grid_cell
from ..functions.paths import area_code, file_minute
from .sequence import SEGMENT_COL, row_number_in_order, time_segment


def cell_stockouts(raw: DataFrame) -> DataFrame:
    """Periods in which a grid cell that had vehicles before and after had none.

    An area's polls are its snapshot files by the minute in their names,
    numbered in that order.  A cell is served in a poll if the file lists a
    vehicle in it; a jump in the numbers of the polls that serve it is a
    stock-out.  So only served cells are looked at, never the grid of all cells
    and polls.  Missing files don't count as polls, rows without both
    coordinates serve no cell, and files without a minute in their name are left out.
    """
    polls = (raw.select("source_file").distinct()
             .select("source_file", area_code("source_file").alias("area_code"), file_minute("source_file").alias("minute"))
             .filter("area_code is not null and minute is not null")
             .withColumn(SEGMENT_COL, time_segment("minute")))
    polls = row_number_in_order(polls, "area_code", ["minute", "source_file"], out="poll").drop(SEGMENT_COL)
    placed = F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~F.isnan("lat") & ~F.isnan("lon")
    served = raw.filter(placed).select("source_file", grid_cell("lat").alias("cell_lat"), grid_cell("lon").alias("cell_lon")).distinct()
    order = Window.partitionBy("area_code", "cell_lat", "cell_lon").orderBy("poll")
    gaps = (served.join(polls, on="source_file")
            .withColumn("before", F.lag(F.struct("poll", "minute")).over(order))
            .filter(F.col("poll") > F.col("before.poll") + 1))
    return gaps.select("area_code", "cell_lat", "cell_lon", F.col("before.minute").alias("last_available"),
                       F.col("minute").alias("next_available"),
                       (F.col("poll") - F.col("before.poll") - 1).cast("bigint").alias("polls"))
