WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_city AS city, geolocation_state AS state,
           nullif(geolocation_lat, '')::DOUBLE AS lat, nullif(geolocation_lng, '')::DOUBLE AS lng
    FROM (SELECT DISTINCT * FROM raw_geolocation)
    WHERE zip_code_prefix IS NOT NULL AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
), positions AS (
    SELECT zip_code_prefix, count(*) AS point_count, median(lat) AS latitude, median(lng) AS longitude
    FROM points GROUP BY ALL
), cities AS (
    SELECT zip_code_prefix, first(city ORDER BY n DESC, city) AS city
    FROM (SELECT zip_code_prefix, city, count(*) AS n FROM points WHERE city <> '' GROUP BY ALL) GROUP BY ALL
), states AS (
    SELECT zip_code_prefix, first(state ORDER BY n DESC, state) AS state
    FROM (SELECT zip_code_prefix, state, count(*) AS n FROM points WHERE state <> '' GROUP BY ALL) GROUP BY ALL
)
SELECT * FROM positions LEFT JOIN cities USING (zip_code_prefix) LEFT JOIN states USING (zip_code_prefix)
