WITH
centres AS (
    SELECT state, city, radians(round(latitude)) AS north, radians(round(longitude)) AS east
    FROM located_listings
    GROUP BY state, city, north, east
    HAVING count(*) >= 3
    QUALIFY row_number() OVER (PARTITION BY state, city ORDER BY count(*) DESC, north, east) = 1
),
cosines AS (
    SELECT *, radians(latitude) AS y, radians(longitude) AS x,
           sin(y) * sin(north) + cos(y) * cos(north) * cos(x - east) AS as_listed,
           sin(x) * sin(north) + cos(x) * cos(north) * cos(y - east) AS if_swapped
    FROM businesses JOIN centres USING (state, city)
)
SELECT DISTINCT business_id, state, city, latitude, longitude,
       CASE WHEN if_swapped >= cos(150 / 6371) THEN 'swapped' ELSE 'far' END AS fault
FROM cosines
WHERE business_id IS NOT NULL AND as_listed < cos(150 / 6371)
