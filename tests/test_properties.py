"""Random small fleets against brute-force walks of both trip definitions."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from curbtrace.operators import movement as M
from curbtrace.operators import stops as ST
from curbtrace.operators.sightings import sightings

from .builders import frame, sighting
from .conftest import assert_same_rows
from .reference import haversine

POSITIONS = [(1.0, 2.0), (3.0, 3.0), (5.0, 5.0), (None, 4.0)]


@st.composite
def fleets(draw):
    rows = []
    for plate in draw(st.lists(st.sampled_from(["P1", "P2", "P3"]), min_size=1, max_size=3, unique=True)):
        n = draw(st.integers(min_value=1, max_value=8))
        minutes = sorted(draw(st.lists(st.integers(0, 3000), min_size=n, max_size=n)))
        for i, m in enumerate(minutes):
            lat, lon = draw(st.sampled_from(POSITIONS))
            rows.append(sighting(plate, lat, lon, m, line=i + 1, energy=draw(st.integers(0, 100))))
    repeats = draw(st.lists(st.integers(0, len(rows) - 1), max_size=2))
    rows += [dict(rows[i]) for i in repeats]
    order = draw(st.permutations(range(len(rows))))
    return [rows[i] for i in order]


def _key(r):
    return r["plate"], (r["retrieved_datestamp"], r["retrieved_timestamp"]), r["source_file"], r["line_no"]


def brute_change_trips(rows):
    out, by = [], {}
    for r in sorted(rows, key=_key):
        by.setdefault(r["plate"], []).append(r)
    for plate, rs in by.items():
        origin = None
        for r in rs:
            if origin is None:
                origin = r
                continue
            same = (r["lat"] is not None and r["lon"] is not None
                    and r["lat"] == origin["lat"] and r["lon"] == origin["lon"])
            if not same:
                out.append((plate, origin["lat"], origin["lon"], origin["retrieved_datestamp"],
                            origin["retrieved_timestamp"], origin["energyLevel"], r["lat"], r["lon"],
                            r["retrieved_datestamp"], r["retrieved_timestamp"], r["energyLevel"],
                            haversine(origin["lat"], origin["lon"], r["lat"], r["lon"])))
                origin = r
    return out


def _when(r):
    return dt.datetime.strptime(r["retrieved_datestamp"] + " " + r["retrieved_timestamp"], "%Y/%m/%d %H:%M:%S")


def brute_last_seen(rows):
    stops = {}
    for r in rows:
        k = (r["plate"], r["lat"], r["lon"])
        stops[k] = max(stops.get(k, _when(r)), _when(r))
    out, by = [], {}
    for (plate, lat, lon), t in stops.items():
        by.setdefault(plate, []).append((t, -math.inf if lat is None else lat, lon, lat))
    for plate, ss in by.items():
        ss.sort(key=lambda s: (s[0], s[1], s[2]))
        for a, b in zip(ss, ss[1:]):
            out.append((plate, a[3], a[2], b[3], b[2], a[0], b[0]))
    return out


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=fleets())
def test_change_trips_match_brute_force(spark, rows):
    got = [tuple(r) for r in M.change_trips(sightings(frame(spark, rows)), segment_hours=6).collect()]
    assert_same_rows(got, brute_change_trips(rows))


@SETTINGS
@given(rows=fleets())
def test_last_seen_trips_match_brute_force(spark, rows):
    s = sightings(frame(spark, rows))
    got = [tuple(r) for r in ST.trips_last_seen(s, segment_hours=6).collect()]
    assert_same_rows(got, brute_last_seen(rows))
    # n stops give n - 1 trips per plate, and consecutive trips share an endpoint.
    stops = {r.plate: r["count"] for r in ST.last_seen(s).groupBy("plate").count().collect()}
    assert len(got) == sum(n - 1 for n in stops.values())
    by = {}
    for t in sorted(got, key=lambda t: (t[0], t[5])):
        by.setdefault(t[0], []).append(t)
    for trips in by.values():
        for a, b in zip(trips, trips[1:]):
            assert (a[3], a[4], a[6]) == (b[1], b[2], b[5])
