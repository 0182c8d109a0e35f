-- missed_polls: reference result in DuckDB SQL over the fleet tables.
WITH p AS (SELECT DISTINCT regexp_extract(source_file, '(^|/)inbox/([^/]*)/', 2) AS area_code, TRY_CAST(regexp_replace(regexp_extract(source_file, 'fleet_([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})\.csv$', 0), 'fleet_([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})\.csv', '\1-\2-\3 \4:\5:00') AS TIMESTAMP) AS m FROM car_sightings),
q AS (SELECT area_code, m AS gap_start, lead(m) OVER (PARTITION BY area_code ORDER BY m) AS gap_end FROM p WHERE m IS NOT NULL)
SELECT area_code, gap_start, gap_end, CAST(floor(date_diff('minute', gap_start, gap_end) / 5) - 1 AS BIGINT) AS missing
FROM q WHERE gap_end IS NOT NULL AND date_diff('minute', gap_start, gap_end) > 5
