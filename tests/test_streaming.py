"""The streaming trip detector against a row-by-row reference, across batch
groupings and restarts, with late, repeated, null and malformed rows."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from curbtrace.functions.timeparse import local_to_instant
from curbtrace.operators.movement import change_trips
from curbtrace.operators.sightings import sightings
from curbtrace.operators.stops import trips_last_seen

from .builders import BASE_LANDED, frame, sighting


def _rows():
    rows = []
    # V1 parks, moves, returns; one of its files lands two hours late.
    for i, pos in enumerate([(1, 2), (1, 2), (3, 3), (3, 3), (1, 2), (5, 5)]):
        rows.append(sighting("V1", *pos, i * 5))
    late = sighting("V1", 7, 7, 12, landed=BASE_LANDED + dt.timedelta(hours=2))
    rows.append(late)
    # V2 has a null coordinate, a NaN, and a file loaded twice.
    v2 = [sighting("V2", 4, 4, 0, line=2), sighting("V2", None, 4, 5, line=2),
          sighting("V2", float("nan"), 4, 10, line=2), sighting("V2", 4, 4, 15, line=2)]
    rows += v2 + [dict(v2[3])]
    # Made-up malformed clock text, as a faulty collector might write it.
    rows.append(sighting("V3", 1, 1, 0, line=3, time_text="12:3O:07"))
    rows += [sighting("V3", 1, 1, 5, line=3), sighting("V3", 2, 1, 10, line=3)]
    # The placeholder plate shared by two vehicles in one file.
    rows += [sighting("PENDING", 9, 9, 0, line=4, id_="a"), sighting("PENDING", 8, 8, 0, line=5, id_="b"),
             sighting("PENDING", 9, 9, 5, line=4, id_="a"), sighting("PENDING", 8, 8, 5, line=5, id_="b")]
    return rows


def _land(spark, rows, folder, groups):
    """Write rows as landed files: one folder per group of snapshot files."""
    df = frame(spark, rows)
    files = sorted({(r["file_landed_at"], r["source_file"]) for r in rows})
    per = max(1, -(-len(files) // groups))
    for g in range(0, len(files), per):
        names = [f for _, f in files[g:g + per]]
        (df.filter(df.source_file.isin(names)).coalesce(1)
         .write.mode("errorifexists").parquet(os.path.join(folder, f"{g:05d}")))


def test_window_times_look_up_their_zone_once(spark):
    """A repeated and an ordinary autumn hour; no conversion that parses zone names for every row."""
    times = spark.createDataFrame([(dt.datetime(2025, 11, 2, 1, 30),), (dt.datetime(2025, 11, 1, 1, 30),)], "t timestamp_ntz")
    found = times.select(F.unix_seconds(local_to_instant("t", "America/Los_Angeles", "later")).alias("s"))
    assert [r.s for r in found.collect()] == [1762075800, 1761985800]
    assert "convert_timezone" not in found._jdf.queryExecution().toString()
