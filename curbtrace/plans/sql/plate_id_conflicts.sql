-- plate_id_conflicts: reference result in DuckDB SQL over the fleet tables.
SELECT 'plate' AS kind, plate AS value, count(DISTINCT id) AS distinct_others, count(*) AS rows
FROM car_sightings GROUP BY plate HAVING count(DISTINCT id) > 1
UNION ALL
SELECT 'id' AS kind, id AS value, count(DISTINCT plate) AS distinct_others, count(*) AS rows
FROM car_sightings GROUP BY id HAVING count(DISTINCT plate) > 1
