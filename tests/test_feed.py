"""Feed decoding and the collector job, on payloads made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from curbtrace.plans import jobs as J

UTC = dt.timezone.utc


def _elem(vid, plate, lat, lon, energy=50, **extra):
    e = {"status": {"energyLevel": energy, "isAvailable": True},
         "description": {"id": vid, "plate": plate, "model": "x"},
         "location": {"position": {"lat": lat, "lon": lon}, "address": "1 Main St"}}
    e.update(extra)
    return e


def _payloads(spark):
    # Made-up feed pages, including broken and unusual ones.
    t0 = dt.datetime(2025, 11, 2, 8, 30, 5, tzinfo=UTC)   # 01:30 PDT, first pass of the repeated hour
    t1 = dt.datetime(2025, 11, 2, 9, 30, 7, tzinfo=UTC)   # 01:30 PST, second pass
    page0 = json.dumps([_elem("a", "P-1", 45.1, -121.2), _elem("b", "P-2", "45.2", "-121.3", energy=None)])
    page1 = json.dumps([{"status": {"energyLevel": 7}, "description": {"id": "c", "plate": "P-3"}},
                        _elem("d", "P-4", 45.3, -121.4, location={"position": None}),
                        _elem("e", "P-5", "north", -121.5, energy=12.5),
                        _elem("f", "Ñandú-9", 45.4, -121.6)])
    rows = [
        (1, 1, t0, 0, page0), (2, 1, t0 + dt.timedelta(seconds=1), 1, page1),
        (3, 1, t0, 0, page0),                      # same page delivered twice
        (4, 1, t1, 0, '[{"status": {"energyLevel": 1'),  # truncated
        (5, 1, t1, 1, None),                        # failed fetch
        (6, 1, t1, 2, '{"status": {}}'),            # an object, not an array
        (7, 1, t1, 3, "[]"),
        (8, 1, t1 + dt.timedelta(seconds=2), 0, json.dumps([_elem("g", "P-7", 45.5, -121.7)])),
        (9, 99, t1, 0, json.dumps([_elem("h", "P-8", 1.0, 2.0)])),  # unknown area
    ]
    return spark.createDataFrame(rows, "payload_id bigint, area_id bigint, fetched_at timestamp, page int, payload string")


def _areas(spark):
    return spark.createDataFrame([(1, "area-001", "America/Los_Angeles")],
                                 "area_id bigint, area_code string, time_zone string")


def test_ingest_writes_one_file_per_poll(spark, tmp_path):
    rows = J.ingest_feed_payloads_job(_payloads(spark), _areas(spark), str(tmp_path)).collect()
    by_id = {r.id: r for r in rows}
    # Both passes of 01:30 share one file name; the second replaces the first.
    assert set(by_id) == {"g"}
    assert {r.source_file for r in rows} == {"inbox/area-001/fleet_2025_11_02_01_30.csv"}
    # The poll's instant is the fetch time of its page 0; its earlier pages were unreadable.
    assert by_id["g"].retrieved_timestamp == "01:30:07"
    first_pass = J.ingest_feed_payloads_job(_payloads(spark).where("payload_id < 8"), _areas(spark), str(tmp_path / "first"))
    assert {(r.id, r.retrieved_timestamp) for r in first_pass.collect()} == {(x, "01:30:05") for x in "abcdef"}
    q = spark.read.parquet(str(tmp_path / "quarantine"))
    assert sorted(r.payload_id for r in q.collect()) == [4, 5, 6]
    files = spark.read.text(str(tmp_path / "inbox"), recursiveFileLookup=True).filter(F.col("value").startswith("id,"))
    assert files.count() == 1
