WITH
counted AS (
    SELECT business_id, date_trunc('month', day)::DATE AS month_start, count(*) AS n
    FROM visits GROUP BY ALL
),
calendar AS (
    SELECT business_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM counted GROUP BY business_id
)
SELECT business_id, month_start, coalesce(n, 0) AS check_ins,
       avg(coalesce(n, 0)) OVER (in_order ROWS 2 PRECEDING) AS moving_average,
       coalesce(n, 0) / lag(n, 12) OVER in_order - 1 AS yearly_growth
FROM calendar LEFT JOIN counted USING (business_id, month_start)
WINDOW in_order AS (PARTITION BY business_id ORDER BY month_start)
