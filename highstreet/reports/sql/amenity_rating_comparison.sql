WITH stated AS (
    UNPIVOT (SELECT stars, is_open, unnest(attributes) FROM businesses)
    ON COLUMNS(* EXCLUDE (stars, is_open)) INTO NAME amenity VALUE written
)
SELECT amenity, lower(replace(written, '''', '')) AS setting, count(*) AS listings,
       avg(stars) AS average_rating, avg((is_open = 1)::INT) AS open_share
FROM stated
WHERE setting NOT IN ('', 'none')
GROUP BY ALL
