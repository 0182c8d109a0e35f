"""Hand-made fixtures: three snapshots and the edge cases that tell the two
trip definitions apart."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from curbtrace.operators import movement as M
from curbtrace.operators import stops as ST
from curbtrace.operators.sightings import sightings

from .builders import frame, sighting, track


def t(h, m, s=0):
    return dt.datetime(2024, 11, 10, h, m, s)


@pytest.fixture
def three_snapshots(spark):
    # Three polls at file minutes 09:01-09:03 with row times 09:40:31-33.
    rows = [
        sighting("TEST1", 1, 2, 40, second=31, file_minute=1, id_="xxx"),
        sighting("TEST2", 3, 3, 40, second=31, file_minute=1, id_="yyy", line=2),
        sighting("TEST1", 1, 2, 40, second=32, file_minute=2, id_="xxx"),
        sighting("TEST2", 5, 5, 40, second=32, file_minute=2, id_="yyy", line=2),
        sighting("TEST1", 1, 2, 40, second=33, file_minute=3, id_="xxx"),
        sighting("TEST2", 5, 16, 40, second=33, file_minute=3, id_="yyy", line=2),
        sighting("TEST3", 3, 3, 40, second=33, file_minute=3, id_="zzz", line=3),
    ]
    return sightings(frame(spark, rows))


def test_three_snapshots_both_definitions(three_snapshots):
    last_seen = ST.trips_last_seen(three_snapshots).orderBy("time1").collect()
    change = M.change_trips(three_snapshots).orderBy("to_time").collect()
    assert [(r.plate, r.lat1, r.long1, r.lat2, r.long2) for r in last_seen] == [
        ("TEST2", 3.0, 3.0, 5.0, 5.0), ("TEST2", 5.0, 5.0, 5.0, 16.0)]
    assert [(r.time1, r.time2) for r in last_seen] == [(t(9, 40, 31), t(9, 40, 32)),
                                                        (t(9, 40, 32), t(9, 40, 33))]
    assert [(r.from_lat, r.from_lon, r.to_lat, r.to_lon) for r in change] == [
        (3.0, 3.0, 5.0, 5.0), (5.0, 5.0, 5.0, 16.0)]
    assert [round(r.distance_km, 6) for r in change] == [314.115809, 1218.475493]


def test_three_snapshots_stops_flags_and_state(three_snapshots):
    assert ST.last_seen(three_snapshots).count() == 5
    counts = {r.movement: r["count"] for r in
              M.flag_movement(three_snapshots).groupBy("movement").count().collect()}
    assert counts == {"new": 3, "parked": 2, "moved": 2}
    state = {r.plate: r for r in M.vehicle_state(three_snapshots).collect()}
    # The origin keeps its first sighting's time while parked.
    assert (state["TEST1"].from_lat, state["TEST1"].from_time) == (1.0, "09:40:31")
    assert (state["TEST2"].from_lon, state["TEST2"].from_time) == (16.0, "09:40:33")
    assert (state["TEST3"].from_lat, state["TEST3"].from_time) == (3.0, "09:40:33")


def _ls(spark, positions):
    s = sightings(frame(spark, track("V1", positions)))
    return [(r.time1.minute, r.time2.minute) for r in ST.trips_last_seen(s).orderBy("time1").collect()]


def _oc(spark, positions):
    s = sightings(frame(spark, track("V1", positions)))
    return [(int(r.from_time[3:5]), int(r.to_time[3:5]))
            for r in M.change_trips(s).orderBy("to_time").collect()]


@pytest.mark.parametrize("positions, last_seen, on_change", [
    ("AABB", [(5, 15)], [(0, 10)]),
    ("ABA", [(5, 10)], [(0, 5), (5, 10)]),
    ("ABCBD", [(0, 10), (10, 15), (15, 20)], [(0, 5), (5, 10), (10, 15), (15, 20)]),
])
def test_definitions_disagree_on_revisits_and_parking(spark, positions, last_seen, on_change):
    assert _ls(spark, list(positions)) == last_seen
    assert _oc(spark, list(positions)) == on_change


def test_vanish_and_reappear_is_no_trip(spark):
    rows = track("V1", ["A", "A"]) + [sighting("V1", 1, 2, 20)]
    s = sightings(frame(spark, rows))
    assert M.change_trips(s).count() == 0
    assert ST.trips_last_seen(s).count() == 0


def test_jitter_merges_only_as_float(spark):
    rows = [sighting("V1", 49.2, -123.102684, 0), sighting("V1", 49.2, -123.102686, 5)]
    s = sightings(frame(spark, rows))
    assert ST.trips_last_seen(s).count() == 1
    assert ST.trips_last_seen(s, coord_type="float").count() == 0


def test_null_positions(spark):
    s = sightings(frame(spark, track("V1", ["A", None, None])))
    trips = M.change_trips(s).collect()
    assert len(trips) == 2 and all(r.distance_km is None for r in trips)
    assert ST.trips_last_seen(s).count() == 1


def test_nan_coordinate_counts_as_null(spark):
    rows = track("V1", ["A", "A"]) + [sighting("V1", float("nan"), 2.0, 10)]
    s = sightings(frame(spark, rows))
    got = M.change_trips(s).collect()
    assert len(got) == 1 and got[0].to_lat is None


def test_exact_repeats_change_nothing_except_null_rows(spark):
    rows = track("V1", ["A", "B"])
    rows_null = [sighting("V1", None, 2.0, 10)]
    s = sightings(frame(spark, rows + rows + rows_null + rows_null))
    assert M.change_trips(s).count() == 1 + 2
    runs = M.stop_dwell_times(s).orderBy("first_seen").collect()
    assert [r.sightings for r in runs] == [2, 2, 1, 1]


def test_bad_time_text_is_quarantined_not_fatal(spark):
    # Made-up malformed clock texts, as a faulty collector might write them.
    bad = ["", "25:61:00", "12:3O:07", "9:5:1", "nan", "24:00:00"]
    rows = [sighting("V1", 1, 2, i, time_text=b, line=i + 1) for i, b in enumerate(bad)]
    rows.append(sighting("V1", 1, 2, 30, day="2024-11-10"))
    rows.append(sighting("V1", 1, 2, 31, day="2024/02/30"))
    raw = frame(spark, rows)
    assert sightings(raw).count() == 1
    from curbtrace.operators.sightings import invalid_time_rows
    assert invalid_time_rows(raw).count() == len(rows) - 1


def test_parked_window_split_by_segment_equals_single_partition(spark):
    # Three days of a parked vehicle, then moves: segment boundaries must not
    # create or lose trips.
    rows = [sighting("V1", 1, 2, m) for m in range(0, 3 * 24 * 60, 60)]
    rows += [sighting("V1", 3, 3, 3 * 24 * 60 + 5), sighting("V1", 1, 2, 3 * 24 * 60 + 10)]
    s = sightings(frame(spark, rows))
    for hours in (1, 24, 1000):
        trips = M.change_trips(s, segment_hours=hours).orderBy("to_date", "to_time").collect()
        assert [(r.from_time, r.to_lat) for r in trips] == [("09:00:00", 3.0), (
            trips[1].from_time, 1.0)]
        assert trips[0].from_date == "2024/11/10"
        runs = M.stop_dwell_times(s, segment_hours=hours).agg(F.sum("sightings"), F.count("*")).first()
        assert tuple(runs) == (len(rows), 3)


def test_area_change_trips_ignore_moves_between_areas(spark):
    from curbtrace.operators.areas import area_change_trips
    rows = [sighting("V1", 1, 2, 0, area="area-001"), sighting("V1", 3, 3, 5, area="area-002"),
            sighting("V1", 1, 2, 10, area="area-001"), sighting("V1", 5, 5, 15, area="area-001")]
    s = sightings(frame(spark, rows))
    assert M.change_trips(s).count() == 3
    got = area_change_trips(s).collect()
    assert [(r.area_code, r.from_lat, r.to_lat) for r in got] == [("area-001", 1.0, 5.0)]


def test_trips_can_start_when_the_origin_was_last_seen(spark):
    raw = frame(spark, track("P", ["A", "A", "A", "B", "C"], every=45))
    first = M.change_trips(sightings(raw)).orderBy("to_time").collect()
    last = M.change_trips(sightings(raw), origin_time="last_seen").orderBy("to_time").collect()
    assert [r.from_time for r in first] == ["09:00:00", "11:15:00"]
    assert [r.from_time for r in last] == ["10:30:00", "11:15:00"]
