-- energy_per_km_fit: reference result in DuckDB SQL over the fleet tables.
WITH {timed_rows},
sightings AS (SELECT * FROM valid WHERE observed_at IS NOT NULL),
{change_trips},
r AS (SELECT regexp_extract(to_source_file, '(^|/)inbox/([^/]*)/', 2) AS area_code, distance_km AS x,
             CAST(from_energylevel - to_energylevel AS DOUBLE) AS y
      FROM change
      WHERE from_energylevel BETWEEN 0 AND 100 AND to_energylevel BETWEEN 0 AND 100 AND distance_km > CAST(0.1 AS DOUBLE)
        AND from_energylevel - to_energylevel BETWEEN 0 AND 100)
SELECT area_code, count(*) AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       CASE WHEN var_pop(y) > 0 THEN regr_r2(y, x) END AS r2
FROM r GROUP BY area_code HAVING count(DISTINCT x) >= 2
