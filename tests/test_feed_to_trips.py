"""The job from feed pages to trips: stopped anywhere and repeated, or run in parts, it gives one run's result."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from curbtrace.operators.sightings import sightings
from curbtrace.plans import jobs as J
from curbtrace.sources.tables import read_table

from .conftest import assert_same_rows

STATE = ["plate", "from_lat", "from_lon", "from_energylevel", "from_date", "from_time"]


@pytest.fixture(scope="module")
def pages(spark, odd_dir):
    """Pages of the first two hours, and their areas and saved state."""
    payloads = read_table(spark, odd_dir, "poll_payloads")
    first = payloads.agg(F.date_trunc("minute", F.min("fetched_at"))).first()[0]
    early = payloads.withColumn("minutes", (F.unix_timestamp("fetched_at") - F.lit(int(first.timestamp()))) / 60).filter("minutes < 120").cache()
    return early, read_table(spark, odd_dir, "service_areas"), read_table(spark, odd_dir, "car_status")


def outcome(spark, root, trips):
    state = J.read_current_state(spark, os.path.join(root, "state")).select(*STATE)
    left = [str(p.relative_to(root)) for p in Path(root, "inbox").rglob("fleet_*.csv")]
    archived = sorted(p.name for p in Path(root, "archive").rglob("fleet_*.csv"))
    return [tuple(r) for r in trips.collect()], [tuple(r) for r in state.collect()], left, archived


@pytest.fixture(scope="module")
def clean(spark, pages, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("clean"))
    payloads, areas, state = pages
    return outcome(spark, root, J.feed_to_trips_job(payloads, areas, state, root))


def test_parts_equal_one_run(spark, pages, clean, tmp_path):
    payloads, areas, state = pages
    for part in ("minutes < 45", "minutes >= 45 and minutes < 50", "minutes >= 50"):
        trips = J.feed_to_trips_job(payloads.filter(part), areas, state, str(tmp_path))
    found = outcome(spark, str(tmp_path), trips)
    assert_same_rows(found[0], clean[0])
    assert_same_rows(found[1], clean[1])
    assert found[2:] == clean[2:]


@pytest.mark.parametrize("module, step", [ (J, "write_state_version"), (J, "read_published_trips")])
def test_stopped_run_can_be_repeated(spark, pages, clean, tmp_path, monkeypatch, module, step):
    payloads, areas, state = pages
    whole = getattr(module, step)

    def stops(*args):
        if step in ("_rename_all", "archive_files"):
            # Half of the files have moved already.
            names = list(args[1])
            whole(args[0], names[: len(names) // 2], *args[2:])
        raise OSError("made-up storage fault")

    with monkeypatch.context() as patched:
        patched.setattr(module, step, stops)
        with pytest.raises(OSError):
            J.feed_to_trips_job(payloads, areas, state, str(tmp_path))
    found = outcome(spark, str(tmp_path), J.feed_to_trips_job(payloads, areas, state, str(tmp_path)))
    assert_same_rows(found[0], clean[0])
    assert_same_rows(found[1], clean[1])
    assert found[2:] == clean[2:]
