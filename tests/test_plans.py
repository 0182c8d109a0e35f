"""Plan shape: no Python in batch plans, pruned scans, no self-join."""

import pytest

from curbtrace.operators.sightings import sightings
from curbtrace.operators.spots import clean_trips
from curbtrace.operators.walk import starts, walk
from curbtrace.plans import catalog
from curbtrace.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["trips_last_seen", "trips_on_change", "stop_dwell_times",
                                  "data_layer", "sighting_quality_report", "od_cell_matrix"])
def test_batch_plans_stay_in_the_jvm(spark, tables_dir, name):
    plan = _plan(getattr(catalog, name)(spark, tables_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_flagship_scan_is_pruned_and_has_no_self_join(spark, tables_dir):
    df = catalog.trips_last_seen(spark, tables_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "file_landed_at" not in plan.split("ReadSchema")[1].split("\n")[0]
    # The only join attaches the small per-segment carry table; the stops are
    # never joined with themselves on row numbers.
    assert "row_num" not in plan


def _repartition_exchanges(plan):
    found = []

    def visit(node):
        if node.nodeName() == "Exchange" and "REPARTITION_BY_COL" in node.toString():
            found.append(node)
        children = node.children().iterator()
        while children.hasNext():
            visit(children.next())

    visit(plan)
    return found


@pytest.mark.parametrize("name", ["trips_on_change", "trips_last_seen"])
def test_segmented_walk_shuffles_its_input_once(spark, tables_dir, name):
    # The rows and the per-segment summary read the same exchange, which
    # Spark reuses only when both branches plan it identically.
    plan = getattr(catalog, name)(spark, tables_dir)._jdf.queryExecution().sparkPlan()
    exchanges = _repartition_exchanges(plan)
    assert len(exchanges) == 2 and exchanges[0].sameResult(exchanges[1])


@pytest.mark.parametrize("name", ["trips_on_change", "trips_on_change_by_area", "trip_durations"])
def test_starts_are_found_once_and_shuffled_for_both_readers(spark, tables_dir, name):
    # The few starts are shuffled again; without that shuffle each reader would sort all sightings.
    assert _plan(getattr(catalog, name)(spark, tables_dir)).count("REPARTITION_BY_COL") == 2


@pytest.mark.parametrize("keys", [["plate"], ["id", "plate"]])
@pytest.mark.parametrize("hours", [1, 6])
def test_starts_equal_those_of_the_full_walk(spark, tables_dir, keys, hours):
    seen = sightings(read_table(spark, tables_dir, "car_sightings"))
    names = [*keys, "lat", "lon", "observed_at", "source_file", "line_no", "movement", "start_before",
             "seen_before.retrieved_datestamp", "seen_before.retrieved_timestamp"]
    few = starts(seen, keys, hours, seen_before=True).select(*names)
    walked = walk(seen, keys).filter("is_start").select(*names)
    assert few.exceptAll(walked).isEmpty() and walked.exceptAll(few).isEmpty()


def test_availability_shuffles_rows_once_by_file(spark, tables_dir):
    plan = _plan(catalog.fleet_availability_per_poll(spark, tables_dir))
    assert plan.count("Exchange") == 1


def test_quality_report_reduces_lines_before_the_shuffle(spark, tables_dir):
    plan = _plan(catalog.sighting_quality_report(spark, tables_dir))
    assert not any("Exchange" in line and "line_no" in line for line in plan.splitlines())


def test_clean_trips_look_back_over_one_shuffle(spark, tables_dir):
    seen = sightings(read_table(spark, tables_dir, "car_sightings"))
    exchanges = _repartition_exchanges(clean_trips(seen)._jdf.queryExecution().sparkPlan())
    assert len(exchanges) == 2 and exchanges[0].sameResult(exchanges[1])
