-- sighting_quality_report: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL),
v AS (
  SELECT *, CASE WHEN observed_at IS NULL THEN 'bad_time'
                 WHEN lat IS NULL OR lon IS NULL THEN 'missing_position'
                 WHEN energyLevel IS NOT NULL AND (energyLevel < 0 OR energyLevel > 100) THEN 'energy_range'
                 WHEN plate <> upper(trim(plate)) THEN 'plate_format' END AS reason,
         regexp_extract(source_file, '(^|/)inbox/([^/]*)/', 2) AS area_code, CAST(TRY_CAST(regexp_replace(regexp_extract(source_file, 'fleet_([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})\.csv$', 0), 'fleet_([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})\.csv', '\1-\2-\3 \4:\5:00') AS TIMESTAMP) AS DATE) AS file_date,
         date_diff('microseconds', timezone('America/Los_Angeles', TRY_CAST(regexp_replace(regexp_extract(source_file, 'fleet_([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})\.csv$', 0), 'fleet_([0-9]{4})_([0-9]{2})_([0-9]{2})_([0-9]{2})_([0-9]{2})\.csv', '\1-\2-\3 \4:\5:00') AS TIMESTAMP)), file_landed_at) > 15 * 60000000 AS late
  FROM valid),
d AS (SELECT area_code, file_date, count(*) AS n FROM (SELECT DISTINCT area_code, file_date, source_file, line_no FROM v) GROUP BY ALL)
SELECT v.area_code, v.file_date, count(*) AS rows, count(DISTINCT source_file) AS files,
       count(*) - any_value(d.n) AS repeated_rows,
       count(*) FILTER (WHERE reason = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE reason = 'missing_position') AS missing_position,
       count(*) FILTER (WHERE reason = 'energy_range') AS energy_range,
       count(*) FILTER (WHERE reason = 'plate_format') AS plate_format,
       count(DISTINCT source_file) FILTER (WHERE late) AS late_files
FROM v JOIN d ON v.area_code IS NOT DISTINCT FROM d.area_code AND v.file_date IS NOT DISTINCT FROM d.file_date
GROUP BY v.area_code, v.file_date
