"""Approximate aggregates within their stated error; PageRank against a
brute-force power iteration."""

import math

import numpy as np
from pyspark.sql import functions as F

from curbtrace.operators import analytics as AN
from curbtrace.operators import fleet as FL
from curbtrace.operators import movement as M
from curbtrace.operators.graph import flow_edges, pagerank
from curbtrace.operators.sightings import sightings
from curbtrace.sources.tables import read_table


def _rank_ok(values, q, got, tol=0.01):
    values = sorted(values)
    n = len(values)
    target = q * n
    lo = np.searchsorted(values, got, side="left")
    hi = np.searchsorted(values, got, side="right")
    return got in values and (lo - tol * n - 1 <= target <= hi + tol * n + 1)


def test_distance_quantiles_within_one_percent_of_rank(spark, tables_dir):
    trips = M.change_trips_from_flags(M.flag_movement(sightings(read_table(spark, tables_dir, "car_sightings"))))
    got = AN.approx_trip_distance_quantiles(trips).collect()
    assert got
    exact = trips.filter(F.col("distance_km").isNotNull()).select(
        F.regexp_extract("to_source_file", "inbox/([^/]*)/", 1).alias("a"),
        AN.L.day_period("from_observed_at").alias("p"), "distance_km").collect()
    for r in got:
        vals = [x.distance_km for x in exact if x.a == r.area_code and x.p == r.day_period]
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.95, r.p95)):
            assert _rank_ok(vals, q, v)


def test_approx_distinct_within_five_percent(spark, tables_dir):
    s = sightings(read_table(spark, tables_dir, "car_sightings"))
    approx = {(r.area_code, r.day): r.approx_vehicles for r in FL.approx_daily_active_vehicles(s).collect()}
    exact = {(r.area_code, r.day): r.vehicles for r in FL.daily_fleet_size(s).collect()}
    assert approx.keys() == exact.keys()
    ok = sum(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert ok >= 0.95 * len(exact) and min(approx.values()) >= 1


def test_pagerank_matches_power_iteration(spark):
    edges = spark.createDataFrame(
        [(0, 0, 0, 1, 3.0), (0, 1, 0, 0, 1.0), (0, 1, 0, 2, 1.0), (0, 2, 0, 2, 2.0), (0, 0, 0, 3, 1.0)],
        "src_lat bigint, src_lon bigint, dst_lat bigint, dst_lon bigint, w double")
    got = {r.cell_lon: r.pagerank for r in pagerank(edges).collect()}
    n = 4
    w = np.zeros((n, n))
    for s, d, x in [(0, 1, 3), (1, 0, 1), (1, 2, 1), (2, 2, 2), (0, 3, 1)]:
        w[s, d] += x
    out = w.sum(axis=1)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        contrib = np.array([sum(r[u] * w[u, v] / out[u] for u in range(n) if out[u] > 0) for v in range(n)])
        r = 0.15 / n + 0.85 * (contrib + dangling / n)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for v in range(n):
        assert math.isclose(got[v], r[v], rel_tol=1e-6)


def test_energy_fit_recovers_a_line(spark):
    rows = [("inbox/area-001/fleet_2024_01_01_00_00.csv", float(d), 80, int(80 - (3 + 2 * d)))
            for d in (1, 2, 3, 4, 5)]
    trips = spark.createDataFrame(rows, "to_source_file string, distance_km double, from_energylevel int, "
                                        "to_energylevel int").withColumns({
        "plate": F.lit("P"), "from_date": F.lit("d"), "from_time": F.lit("t"), "to_date": F.lit("d"),
        "to_time": F.lit("t")})
    r = AN.energy_per_km_fit(trips).first()
    assert (r.area_code, r.n) == ("area-001", 5)
    assert math.isclose(r.slope, 2.0) and math.isclose(r.intercept, 3.0) and math.isclose(r.r2, 1.0)
