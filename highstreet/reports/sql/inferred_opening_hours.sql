WITH
runs AS (
    SELECT *, unnest(range(1, 25))::INT AS duration
    FROM (SELECT *, unnest(range(24))::INT AS opens FROM visits)
    WHERE business_id IN (SELECT business_id FROM businesses)
      AND business_id NOT IN (SELECT business_id FROM opening_spans)
),
measured AS (
    SELECT business_id, opens, duration, count(*) AS total_check_ins,
           count(*) FILTER ((hour(moment) - opens + 24) % 24 < duration) AS held
    FROM runs GROUP BY ALL
)
SELECT business_id, opens, (opens + duration) % 24 AS closes, total_check_ins
FROM measured
WHERE total_check_ins >= 20 AND held * 100 >= total_check_ins * 90
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY duration, held DESC, opens) = 1
