"""Batch jobs: incremental runs in halves equal one run; written tables."""

import os

from pyspark.sql import functions as F

from curbtrace.operators import movement as M
from curbtrace.operators.sightings import sightings
from curbtrace.plans import jobs as J
from curbtrace.sources.tables import read_table

from .conftest import assert_same_rows


def test_incremental_halves_equal_one_run(spark, tables_dir, tmp_path):
    raw = read_table(spark, tables_dir, "car_sightings")
    status = read_table(spark, tables_dir, "car_status")
    times = sightings(raw).select("observed_at")
    middle = times.orderBy("observed_at").collect()[times.count() // 2].observed_at
    obs = sightings(raw).select("source_file", "line_no", "observed_at").distinct()
    early = raw.join(obs.filter(F.col("observed_at") <= middle).select("source_file", "line_no").distinct(),
                     on=["source_file", "line_no"], how="left_semi")
    late = raw.join(early.select("source_file", "line_no").distinct(), on=["source_file", "line_no"],
                    how="left_anti")

    one = str(tmp_path / "one")
    single = J.trips_incremental_job(raw, status, one).collect()
    two = str(tmp_path / "two")
    J.trips_incremental_job(early, status, two)
    saved = J.read_current_state(spark, os.path.join(two, "state"))
    halves = J.trips_incremental_job(late, saved, two).collect()
    assert_same_rows([tuple(r) for r in halves], [tuple(r) for r in single])

    cols = ["plate", "from_lat", "from_lon", "from_energylevel", "from_date", "from_time"]
    a = J.read_current_state(spark, os.path.join(one, "state")).select(*cols).collect()
    b = J.read_current_state(spark, os.path.join(two, "state")).select(*cols).collect()
    assert_same_rows([tuple(r) for r in b], [tuple(r) for r in a])


def test_on_change_job_writes_trips_state_and_quarantine(spark, tables_dir, tmp_path):
    raw = read_table(spark, tables_dir, "car_sightings")
    out = str(tmp_path / "job")
    trips = J.trips_on_change_job(raw, out)
    assert_same_rows([tuple(r) for r in trips.collect()],
                     [tuple(r) for r in M.change_trips(sightings(raw)).collect()])
    state = J.read_current_state(spark, os.path.join(out, "state"))
    assert state.count() == state.select("plate").distinct().count() == sightings(raw).select("plate").distinct().count()
    q = spark.read.parquet(os.path.join(out, "quarantine"))
    assert q.count() == raw.count() - sightings(raw).count()


def test_last_seen_job_writes_sorted_table(spark, tables_dir, tmp_path):
    raw = read_table(spark, tables_dir, "car_sightings")
    table = J.trips_last_seen_job(raw, str(tmp_path / "ls"), table_name="ls_trips_test")
    rows = spark.read.parquet(str(tmp_path / "ls" / "trips")).collect()
    keys = [(r.plate, r.time1) for r in rows]
    assert keys == sorted(keys)
    assert table.count() == len(rows)
