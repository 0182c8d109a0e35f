"""The demand forecast: better than last week, blind to what comes later."""

import datetime as dt

from pyspark.sql import functions as F

from curbtrace.operators.analytics import trip_durations
from curbtrace.operators.forecast import demand_forecast
from curbtrace.operators.movement import change_trips_from_flags, flag_movement
from curbtrace.operators.sightings import sightings
from curbtrace.sources.tables import read_table


def test_forecast(spark, tables_dir):
    seen = sightings(read_table(spark, tables_dir, "car_sightings")).cache()
    found = {(r.area_code, r.hour): r for r in demand_forecast(seen).collect()}
    end = seen.agg(F.max("observed_at")).first()[0].replace(hour=0, minute=0, second=0)
    begin = end - dt.timedelta(days=7)
    areas = {area for area, _ in found}
    assert set(found) == {(a, begin + dt.timedelta(hours=h)) for a in areas for h in range(168)}
    trips = change_trips_from_flags(flag_movement(seen), origin_time="last_seen")
    true = {}
    for d, t in zip(trip_durations(trips).collect(), trips.select("to_source_file").collect()):
        key = (t.to_source_file.split("/")[1], d.left_at.replace(minute=0, second=0))
        true[key] = true.get(key, 0) + 1
    assert all(r.departures == true.get(key, 0) and r.predicted >= 0 for key, r in found.items())
    missed = sum((r.predicted - r.departures) ** 2 for r in found.values())
    last_week = sum((true.get((a, h - dt.timedelta(days=7)), 0) - r.departures) ** 2 for (a, h), r in found.items())
    assert 0 < missed < last_week

    # Without the week's rows, but for one late enough to keep the week.
    later = seen.filter(F.col("observed_at") >= begin).orderBy(F.desc("observed_at"), "source_file", "line_no").limit(1)
    blind = demand_forecast(seen.filter(F.col("observed_at") < begin).unionByName(later)).collect()
    assert {(r.area_code, r.hour): round(r.predicted, 9) for r in blind} == {key: round(r.predicted, 9) for key, r in found.items()}
    seen.unpersist()  # Other tests read plans over the same table.


def test_no_sightings(spark, tables_dir):
    assert demand_forecast(sightings(read_table(spark, tables_dir, "car_sightings").limit(0))).count() == 0
