-- axis_ticks_by_area: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL),
area_sight AS (SELECT *, regexp_extract(source_file, '(^|/)inbox/([^/]*)/', 2) AS area_code FROM sightings),
astops AS (SELECT area_code, plate, lat, lon, max(observed_at) AS last_time FROM area_sight GROUP BY ALL),
aranked AS (SELECT *, row_number() OVER (PARTITION BY area_code, plate ORDER BY last_time, lat NULLS FIRST, lon NULLS FIRST) AS rn FROM astops),
atrips AS (SELECT a.area_code, a.plate, a.last_time AS time1 FROM aranked a JOIN aranked b
           ON a.area_code = b.area_code AND a.plate = b.plate AND a.rn = b.rn - 1),
asum AS (
  SELECT sa.area_id, CAST(time1 AS DATE) AS trip_date,
         strftime(time1, '%b') || ' ' || CAST(day(time1) AS VARCHAR) AS day_label,
         make_timestamp(CAST(sum(epoch_us(time1)::HUGEINT) // count(time1) AS BIGINT)) AS average_time,
         count(*) AS count
  FROM atrips JOIN service_areas sa USING (area_code) GROUP BY ALL),
ainner AS (
  SELECT x.*, sa.west, sa.east, sa.south, sa.north FROM (
    SELECT *, min(trip_date) OVER (PARTITION BY area_id) AS f, max(trip_date) OVER (PARTITION BY area_id) AS l FROM asum) x
  JOIN service_areas sa USING (area_id)
  WHERE trip_date <> f AND trip_date <> l),
layer_by AS (
  SELECT area_id, day_label, average_time, count,
         CASE WHEN n = 1 THEN west WHEN r = n THEN east
              ELSE west + (r - 1) * ((east - west) / (n - 1)) END AS longitude,
         south + (count / peak) * (north - south) AS latitude,
         'Trips' AS trips_dummy_variable, trip_date
  FROM (SELECT *, row_number() OVER (PARTITION BY area_id ORDER BY average_time NULLS FIRST, day_label NULLS FIRST, trip_date) AS r,
               count(*) OVER (PARTITION BY area_id) AS n, max(count) OVER (PARTITION BY area_id) AS peak FROM ainner)
),
ext AS (SELECT area_id, min(longitude) AS x_min, min(latitude) AS y_min, max(latitude) AS y_max FROM layer_by GROUP BY area_id),
lv AS (SELECT area_id, latitude, avg(count) AS mean_count FROM layer_by GROUP BY ALL),
tk AS (SELECT area_id, CAST(i AS INTEGER) AS tick, x_min AS longitude,
              CASE WHEN i = 5 THEN y_max ELSE y_min + i * ((y_max - y_min) / 5) END AS latitude
       FROM ext, range(6) t(i))
SELECT tk.area_id, tick, longitude, tk.latitude,
       CAST(trunc(arg_min(lv.mean_count, (abs(lv.latitude - tk.latitude), lv.latitude))) AS BIGINT) AS label
FROM tk JOIN lv USING (area_id) GROUP BY tk.area_id, tick, longitude, tk.latitude
