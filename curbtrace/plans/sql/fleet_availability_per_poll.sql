-- fleet_availability_per_poll: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL),
per_id AS (SELECT source_file, id, arg_min(energyLevel, line_no) AS e, min(observed_at) AS t FROM sightings GROUP BY ALL)
SELECT source_file, regexp_extract(source_file, '(^|/)inbox/([^/]*)/', 2) AS area_code, min(t) AS observed_at, count(*) AS available,
       avg(CASE WHEN e BETWEEN 0 AND 100 THEN e END) AS mean_energy
FROM per_id GROUP BY source_file
