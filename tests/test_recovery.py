"""Jobs that fail half-way can be repeated, and faults are not taken for missing data."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from curbtrace.operators import annotate as A
from curbtrace.operators.graph import pagerank
from curbtrace.plans import jobs as J
from curbtrace.sources import sinks as SK
from curbtrace.sources.tables import read_if_present

from .builders import frame, track
from .conftest import assert_same_rows

NO_STATE = "plate string, from_lat double, from_lon double, from_energylevel int, from_date string, from_time string"


def test_repeated_incremental_run_adds_no_trips(spark, tmp_path, monkeypatch):
    raw = frame(spark, [*track("P-1", ["A", "B", "C"]), *track("P-2", ["A", "A", "D"])])
    none = spark.createDataFrame([], NO_STATE)
    clean = J.trips_incremental_job(raw, none, str(tmp_path / "clean")).collect()
    assert len(clean) == 3

    def fails(*_):
        raise OSError("made-up storage fault")

    with monkeypatch.context() as patched:
        patched.setattr(J, "write_state_version", fails)
        with pytest.raises(OSError):
            J.trips_incremental_job(raw, none, str(tmp_path / "retried"))
    again = J.trips_incremental_job(raw, none, str(tmp_path / "retried")).collect()
    assert_same_rows([tuple(r) for r in again], [tuple(r) for r in clean])


def test_unreadable_state_is_an_error(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none")) is None
    broken = tmp_path / "state" / "_versions"
    broken.mkdir(parents=True)
    (broken / "part-0.parquet").write_bytes(b"deliberately corrupted for this test")
    with pytest.raises(Exception, match="part-0"):
        J.read_current_state(spark, str(tmp_path / "state"))


def test_pagerank_that_does_not_settle_is_an_error(spark):
    edges = spark.createDataFrame([(0, 0, 0, 1, 1.0), (0, 1, 0, 0, float("nan"))],
                                  "src_lat bigint, src_lon bigint, dst_lat bigint, dst_lon bigint, w double")
    with pytest.raises(ArithmeticError):
        pagerank(edges, damping=0.1, rel_tol=0.1).collect()


def test_origin_layer_keeps_spaces(spark, tmp_path):
    rows = spark.createDataFrame([("ab-1 ",), (" ab-1",)], "plate string")
    SK.layers_sink({"trip_origins": rows}, str(tmp_path))
    back = SK.read_layer_text(spark, os.path.join(tmp_path, "trip_origins"), ["plate"])
    assert sorted(r.plate for r in back.collect()) == [" ab-1", "ab-1 "]


def test_mean_time_is_cut_not_rounded(spark):
    first, second = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 0, 0, 0, 1)
    times = spark.range(3_000_000).select(F.when(F.col("id") == 0, F.lit(first)).otherwise(F.lit(second)).cast("timestamp_ntz").alias("t"))
    assert times.agg(A.mean_time("t")).first()[0] == first
