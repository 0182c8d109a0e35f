-- charging_sessions: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL),
{change_trips},
runs AS (
  SELECT *, sum(CASE WHEN movement <> 'parked' THEN 1 ELSE 0 END) OVER (
              PARTITION BY plate ORDER BY observed_at NULLS FIRST, source_file, line_no,
                       CASE WHEN movement <> 'parked' THEN 0 ELSE 1 END
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM flagged
),
per_run AS (
  SELECT plate, run_id,
         arg_min(lat, CASE WHEN movement <> 'parked' THEN 0 ELSE 1 END) AS lat,
         arg_min(lon, CASE WHEN movement <> 'parked' THEN 0 ELSE 1 END) AS lon,
         min(observed_at) AS first_seen,
         arg_min(energyLevel, (observed_at, source_file, line_no)) FILTER (WHERE energyLevel BETWEEN 0 AND 100) AS start_energy,
         max(energyLevel) FILTER (WHERE energyLevel BETWEEN 0 AND 100) AS peak_energy
  FROM runs GROUP BY plate, run_id)
SELECT plate, lat, lon, first_seen, start_energy, peak_energy, peak_energy - start_energy AS gained
FROM per_run WHERE peak_energy > start_energy
