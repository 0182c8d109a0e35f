"""The published 28-day layout: points, axis lines and ticks, digit for digit."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbtrace.operators import annotate as A
from curbtrace.operators import layout as LY

COUNTS = [15817, 15459, 13198, 13411, 14165, 14103, 15393, 16140, 15330, 13676, 14087, 14450, 14138,
          14467, 14984, 13524, 11744, 12656, 11637, 8339, 10202, 12543, 12524, 11776, 12718, 15597,
          11888, 13197]


@pytest.fixture
def layer(spark):
    start = dt.date(2024, 12, 6)
    rows = []
    for i, c in enumerate(COUNTS):
        d = start + dt.timedelta(days=i)
        rows.append((f"{d:%b} {d.day}", dt.datetime(d.year, d.month, d.day, 13, 0), c))
    series = spark.createDataFrame(rows, "day_label string, average_time timestamp_ntz, count bigint")
    return LY.lay_out(series)


def test_points(layer):
    got = {r.day_label: (r.longitude, r.latitude) for r in layer.collect()}
    assert got["Dec 6"] == (-123.26723, 49.32755019770756)
    assert got["Dec 13"] == (-123.24415411111111, 49.328426)
    assert got["Dec 25"] == (-123.20459544444445, 49.30727388333334)
    assert got["Jan 2"] == (-123.178223, 49.32044616672862)


def test_axis_lines(layer):
    lines = LY.axis_lines(LY.series_extent(layer)).collect()
    assert (lines[0].x1, lines[0].x2) == (-123.27223, -123.17322300000001)
    assert (lines[1].y1, lines[1].y2) == (49.302273883333335, 49.333426)


def test_axis_ticks(layer):
    ticks = LY.axis_ticks(layer).orderBy("latitude").collect()
    assert [r.latitude for r in ticks] == [49.30727388333334, 49.31150430666667, 49.31573473,
                                           49.319965153333335, 49.32419557666667, 49.328426]
    assert [r.label for r in ticks] == [8339, 10202, 11637, 13197, 14467, 16140]


def test_single_day_sits_at_west_and_north(spark):
    one = spark.createDataFrame([("Dec 6", dt.datetime(2024, 12, 6, 12), 5)],
                                "day_label string, average_time timestamp_ntz, count bigint")
    r = LY.lay_out(one).first()
    assert (r.longitude, r.latitude) == (LY.DEFAULT_BOX["west"], LY.DEFAULT_BOX["north"])


def test_tick_midway_takes_lower_level(spark):
    ticks = spark.createDataFrame([(0.0, 1.5)], "longitude double, latitude double")
    levels = spark.createDataFrame([(1.0, 10.0), (2.0, 20.0)], "latitude double, mean_count double")
    assert LY.nearest_value_join(ticks, levels).first().label == 10


def test_labels_of_a_full_day(spark):
    times = [dt.datetime(2024, 12, 8, h, 30) for h in (3, 9, 13, 17, 20)]
    trips = spark.createDataFrame([("P", 1.0, 2.0, t) for t in times],
                                  "plate string, lat1 double, long1 double, time1 timestamp_ntz")
    ann = A.time_annotations(A.annotate(trips)).orderBy("binned_time", "day_period").collect()
    assert [(r.binned_day_time, r.day_period) for r in ann] == [
        ("Dec 8 00:00 - 08:00", "Morning"),
        ("Dec 8 08:00 - 16:00", "Afternoon"), ("Dec 8 08:00 - 16:00", "Morning"),
        ("Dec 8 16:00 - 00:00", "Afternoon"), ("Dec 8 16:00 - 00:00", "Night")]
    assert {(r.day_label, r.day_period_label, r.label_lat, r.label_lon) for r in ann} == {
        ("Dec 8", "Dec 08", 49.307515, -123.251125)}


def test_day_period_boundaries_and_null(spark):
    times = [dt.datetime(2024, 1, 1, 11, 59, 59), dt.datetime(2024, 1, 1, 12), dt.datetime(2024, 1, 1, 17, 59, 59),
             dt.datetime(2024, 1, 1, 18), None]
    df = spark.createDataFrame([(t,) for t in times], "time1 timestamp_ntz")
    got = [r.day_period for r in A.day_period(df).collect()]
    assert got == ["Morning", "Afternoon", "Afternoon", "Night", None]


def test_mean_time_truncates_to_microseconds(spark):
    rows = [(dt.datetime(2024, 1, 1, 0, 0, 0),), (dt.datetime(2024, 1, 1, 0, 0, 0, 1),),
            (dt.datetime(2024, 1, 1, 0, 0, 0, 1),), (None,)]
    df = spark.createDataFrame(rows, "time1 timestamp_ntz").withColumn("day_label", F.lit("Jan 1"))
    r = A.daily_summary(df).first()
    assert r["count"] == 4 and r.average_time == dt.datetime(2024, 1, 1, 0, 0, 0, 0)
