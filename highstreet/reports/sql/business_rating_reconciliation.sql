WITH latest AS (
    SELECT business_id, stars FROM single_reviews
    WHERE user_id IS NOT NULL AND stars IS NOT NULL AND moment IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, business_id ORDER BY moment DESC, review_id DESC
    ) = 1
)
SELECT business_id, listed_stars, count(stars) AS reviewers, avg(stars) AS computed_stars,
       CASE WHEN listed_stars IS NULL OR reviewers < 5 THEN 'unknown'
            WHEN listed_stars - computed_stars >= 1 THEN 'overrated'
            WHEN computed_stars - listed_stars >= 1 THEN 'underrated'
            ELSE 'consistent' END AS verdict
FROM (SELECT business_id, max(stars) AS listed_stars FROM businesses GROUP BY business_id)
LEFT JOIN latest USING (business_id)
WHERE business_id IS NOT NULL
GROUP BY business_id, listed_stars
