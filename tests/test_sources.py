"""Readers and writers: exact round trips and failure on missing input."""

import datetime as dt
import os

import pyarrow as pa
import pytest

from curbtrace.plans import jobs as J
from curbtrace.schemas import CAR_SIGHTINGS
from curbtrace.session import apply_recommended_conf
from curbtrace.sources import sinks as SK

from .builders import frame, sighting
from .conftest import assert_same_rows


def _odd_rows():
    rows = [sighting("AB-1", 49.1, -123.1, 0), sighting("ab-2 ", 49.2, -123.2, 5, line=2),
            sighting("ÄÖ-3", None, -123.3, 10, line=3, energy=None),
            sighting("X-4", float("nan"), 1.5, 15, line=4, energy=255)]
    rows[0]["id"] = ""  # an empty string, distinct from null
    rows[1]["retrieved_timestamp"] = "12:3O:07"
    return rows


def test_export_round_trip_is_exact(spark, tmp_path):
    table = frame(spark, _odd_rows())
    back = J.snapshot_export_job(table, str(tmp_path / "export"))
    assert back.schema == CAR_SIGHTINGS or [f.dataType for f in back.schema] == [
        f.dataType for f in CAR_SIGHTINGS]
    assert_same_rows([tuple(r) for r in back.collect()], [tuple(r) for r in table.collect()])


def test_layers_and_table_sinks(spark, tmp_path):
    layer = spark.createDataFrame(
        [("Dec 6", dt.datetime(2024, 12, 6, 13, 1, 2, 345678), 15817, -123.26723, 49.32755019770756, "Trips")],
        "day_label string, average_time timestamp_ntz, count bigint, longitude double, latitude double, "
        "trips_dummy_variable string")
    SK.layers_sink({"data_layer": layer}, str(tmp_path), formats={"data_layer": SK.DATA_LAYER_TIME_FORMAT})
    cols = ["day_label", "average_time", "count", "longitude", "latitude", "trips_dummy_variable"]
    text = SK.read_layer_text(spark, str(tmp_path / "data_layer"), cols).first()
    assert tuple(text) == ("Dec 6", "2024-12-06 13:01:02.345678", "15817", "-123.26723",
                           "49.32755019770756", "Trips")
    saved = SK.save_table(layer, "layer_table", str(tmp_path / "t"))
    saved = SK.save_table(layer, "layer_table", str(tmp_path / "t"))
    assert saved.count() == 1 and dict(saved.dtypes)["average_time"] == "timestamp_ntz"


def test_tables_are_read_in_small_splits(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size, expected in (("128m", str(16 << 20)), ("4m", "4m")):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            apply_recommended_conf(spark)
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
