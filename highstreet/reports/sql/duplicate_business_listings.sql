WITH
named AS (
    SELECT *, regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS plain
    FROM located_listings WHERE plain <> ''
),
alike AS (
    SELECT a.business_id AS business_id_a, b.business_id AS business_id_b,
           2 * 6371000 * asin(least(1, sqrt(
               sin((a.phi - b.phi) / 2) ** 2
               + cos(a.phi) * cos(b.phi) * sin((a.theta - b.theta) / 2) ** 2
           ))) AS metres
    FROM named a JOIN named b ON b.phi BETWEEN a.phi - 1 / 6371 AND a.phi + 1 / 6371
    WHERE a.business_id < b.business_id AND levenshtein(a.plain, b.plain) <= 1
)
SELECT business_id_a, business_id_b, min(metres) AS distance_m
FROM alike
WHERE metres <= 100
GROUP BY ALL
