-- stop_dwell_times: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL),
{change_trips},
runs AS (
  SELECT *, sum(CASE WHEN movement <> 'parked' THEN 1 ELSE 0 END) OVER (
              PARTITION BY plate ORDER BY observed_at NULLS FIRST, source_file, line_no,
                       CASE WHEN movement <> 'parked' THEN 0 ELSE 1 END
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM flagged
)
SELECT plate, arg_min(lat, CASE WHEN movement <> 'parked' THEN 0 ELSE 1 END) AS lat,
       arg_min(lon, CASE WHEN movement <> 'parked' THEN 0 ELSE 1 END) AS lon,
       min(observed_at) AS first_seen, max(observed_at) AS last_seen, count(*) AS sightings,
       date_diff('microseconds', min(observed_at), max(observed_at)) / 60000000.0 AS dwell_minutes
FROM runs GROUP BY plate, run_id
