WITH
rated AS (
    SELECT business_id, stars, date_trunc('month', day)::DATE AS written
    FROM single_reviews WHERE stars IS NOT NULL AND day IS NOT NULL
),
splits AS (
    SELECT business_id, month_start,
           count(*) FILTER (written < month_start) AS reviews_before,
           avg(stars) FILTER (written < month_start) AS rating_before,
           count(*) FILTER (written >= month_start) AS reviews_since,
           avg(stars) FILTER (written >= month_start) AS rating_since
    FROM rated
    JOIN (SELECT DISTINCT business_id, written AS month_start FROM rated) USING (business_id)
    GROUP BY business_id, month_start
)
SELECT *, (rating_since - rating_before) / sqrt(1 / reviews_before + 1 / reviews_since) AS strength,
       abs(strength) >= 4 AS is_significant
FROM splits
WHERE reviews_before >= 10 AND reviews_since >= 10
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY abs(strength) DESC, month_start) = 1
