"""Published trip counts and trips between spots against plain versions."""

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from curbtrace.operators.publish import map_tiles, public_release
from curbtrace.operators.sightings import sightings
from curbtrace.operators.spots import clean_trips, parking_spots
from curbtrace.sources.sinks import save_csv

from .builders import frame, sighting

SCHEMA = "plate string, lat1 double, long1 double, lat2 double, long2 double, binned_time timestamp_ntz"


def trips(spark, seed=3):
    rng = random.Random(seed)
    near = lambda: rng.choice([49.2, 49.2, 49.25, -12.0]) + rng.choice([0, 0.01, 0.03, 0.2]) + rng.random() / 200
    rows = [(f"P{rng.randrange(12)}", near(), -near(), near(), -near(), dt.datetime(2024, 11, rng.randrange(1, 3), 8)) for _ in range(600)]
    rows += [(plate, 10.001, 10.001, 10.001, 10.001, dt.datetime(2024, 11, 5)) for plate in ("a", "A ", "\ta", "b", "c", "d", None)]
    rows += [("x", None, 1.0, 1.0, 1.0, dt.datetime(2024, 11, 1)), ("x", 85.06, 1.0, 1.0, None, dt.datetime(2024, 11, 1)),
             ("x", 85.0511, -180.0, 1.0, None, dt.datetime(2024, 11, 1)), ("x", 0.0, 180.0, 1.0, None, dt.datetime(2024, 11, 1))]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_release_equals_a_level_by_level_walk(spark, tmp_path):
    rows, df = trips(spark)
    left, expected = [r for r in rows if None not in r[1:5]], set()
    for level in range(11):
        groups = defaultdict(list)
        for r in left:
            groups[(r[5], *(math.floor(v / 0.01) >> level for v in r[1:5]))].append(r)
        left = []
        for (time, *cells), members in groups.items():
            vehicles = {m[0].strip().upper() for m in members if m[0]}
            if len(vehicles) >= 5:
                expected.add((time, level, *cells, len(members), len(vehicles)))
            else:
                left += members
    found = [tuple(r) for r in save_csv(public_release(df), f"{tmp_path}/release").collect()]
    assert len({r[1] for r in found}) > 2 and left
    assert len(found) == len(expected) and set(found) == expected


def test_tiles_add_up_over_zoom_levels(spark):
    rows, df = trips(spark)
    expected = Counter()
    for r in rows:
        if r[1] is None or abs(r[1]) > 85.0511 or not -180 <= r[2] < 180:
            continue
        lat = math.radians(r[1])
        for z in range(19):
            x, y = (r[2] + 180) / 360 * 2**z, (1 - math.log(math.tan(lat) + 1 / math.cos(lat)) / math.pi) / 2 * 2**z
            expected[z, math.floor(x), math.floor(y), r[5]] += 1
    found = {tuple(r)[:4]: r.trips for r in map_tiles(df).collect()}
    assert found == dict(expected)


def test_clean_trips_walk_between_spots(spark):
    rng = random.Random(4)
    places = [(49.2 + k / 100, -123.1) for k in range(4)]
    rows = []
    for car in range(4):
        at = 0
        for k in range(60):
            at = rng.choice([at, at, at, rng.randrange(4)])
            lat, lon = places[at]
            missing = rng.random() < 0.1
            rows.append(sighting(rng.choice(["P1", "P2"]), None if missing else lat + rng.randrange(3) * 4e-5, lon, 17 * k,
                                 energy=rng.choice([50, 101, None]), line=car + 1, id_=f"car{car}"))
    df = sightings(frame(spark, rows + rows[:30]))
    spot = {(r.lat, r.lon): (r.spot_lat, r.spot_lon) for r in parking_spots(df).collect()}
    last, expected = {}, []
    sound = lambda energy: energy if energy is not None and 0 <= energy <= 100 else None
    for r in sorted(df.filter("lat is not null").collect(), key=lambda r: (r.observed_at, r.source_file, r.line_no)):
        before, here = last.get(r.id), spot[r.lat, r.lon]
        if before and spot[before.lat, before.lon] != here:
            expected.append((r.id, r.plate, *spot[before.lat, before.lon], *here, before.observed_at, r.observed_at, sound(before.energyLevel), sound(r.energyLevel)))
        last[r.id] = r
    found = [tuple(r)[:-1] for r in clean_trips(df).collect()]
    assert len(found) > 20 and Counter(found) == Counter(expected)
