WITH outcomes AS (
    SELECT 'business' AS entity,
           CASE WHEN business_id IS NULL OR name IS NULL OR categories IS NULL OR hours IS NULL
                  OR review_count IS NULL OR coalesce(isnan(latitude) OR isnan(longitude), true)
                THEN 'missing'
                WHEN is_open IS DISTINCT FROM 1 THEN 'closed'
                WHEN review_count <= 100 THEN 'few_reviews'
                ELSE 'kept' END AS outcome
    FROM businesses
    UNION ALL
    SELECT 'tip',
           CASE WHEN user_id IS NULL OR business_id IS NULL OR text IS NULL OR date IS NULL
                THEN 'missing'
                WHEN day IS NULL THEN 'bad_date'
                WHEN year(day) <= 2016 THEN 'old'
                ELSE 'kept' END
    FROM dated_tips
    UNION ALL
    SELECT 'user',
           CASE WHEN user_id IS NULL OR name IS NULL OR review_count IS NULL OR friend_count IS NULL
                THEN 'missing'
                WHEN review_count <= 20 THEN 'few_reviews'
                WHEN friend_count < 10 THEN 'few_friends'
                ELSE 'kept' END
    FROM scored_profiles
)
SELECT entity, outcome, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY entity) AS share
FROM outcomes
GROUP BY entity, outcome
