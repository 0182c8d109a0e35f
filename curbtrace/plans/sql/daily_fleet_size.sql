-- daily_fleet_size: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL),
s AS (SELECT regexp_extract(source_file, '(^|/)inbox/([^/]*)/', 2) AS area_code, CAST(observed_at AS DATE) AS day, source_file, id, plate FROM sightings),
pf AS (SELECT area_code, day, source_file, count(DISTINCT id) AS n FROM s GROUP BY ALL)
SELECT area_code, day, count(DISTINCT id) AS vehicles, count(DISTINCT plate) AS plates,
       (SELECT max(n) FROM pf WHERE pf.area_code = s.area_code AND pf.day = s.day) AS peak_available
FROM s GROUP BY area_code, day
