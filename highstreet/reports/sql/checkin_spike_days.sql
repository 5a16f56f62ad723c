WITH days AS (
    SELECT business_id, day, count(*) AS check_ins, min(day) OVER history AS first_day,
           coalesce(sum(count(*)) OVER (
               history RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
           ), 0) AS earlier
    FROM visits
    GROUP BY business_id, day
    WINDOW history AS (PARTITION BY business_id ORDER BY day)
)
SELECT business_id, day AS check_in_date, check_ins, earlier / 28 AS baseline
FROM days
WHERE check_ins >= 5 AND check_ins * 28 >= earlier * 4 AND day - first_day >= 28
