"""curbtrace: car-share fleet analytics on Apache Spark.

The library turns a car-share collector's availability snapshots (one row per
parked vehicle per poll) into trips, vehicle state, data-quality reports and
map-ready layers.  Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so Catalyst plans, prunes and pushes filters
down, and the same code runs on a laptop or on a large cluster.

Sub-packages:

* ``functions``  column expressions (time parsing, labels, distance, grid cells)
* ``sources``    readers and writers (snapshot CSV, feed payloads, layers)
* ``operators``  relational operators (stops, trips, runs, layout, reports)
* ``plans``      batch jobs and the named query catalog
* ``streaming``  Structured Streaming jobs (collector, trip detector, counts)
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
