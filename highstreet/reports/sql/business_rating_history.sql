SELECT review_id, business_id, moment AS reviewed_at, count(*) OVER earlier AS prior_reviews,
       avg(stars) OVER earlier AS prior_rating, avg(stars) OVER recent AS recent_rating
FROM single_reviews
WHERE business_id IS NOT NULL AND stars IS NOT NULL AND moment IS NOT NULL
WINDOW
    earlier AS (
        PARTITION BY business_id ORDER BY moment
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    ),
    recent AS (
        PARTITION BY business_id ORDER BY moment
        RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
