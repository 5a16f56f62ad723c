SELECT state, city, count(*) AS listings,
       first(city) OVER (
           PARTITION BY state, lower(regexp_replace(city, '[^\pL\pN]', '', 'g'))
           ORDER BY count(*) DESC, city
       ) AS usual_spelling
FROM businesses
WHERE city IS NOT NULL
GROUP BY state, city
QUALIFY city <> usual_spelling
