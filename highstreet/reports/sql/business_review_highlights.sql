SELECT business_id, CASE WHEN stars > 3 THEN 'praise' ELSE 'criticism' END AS side,
       review_id, stars, useful, text
FROM single_reviews
WHERE business_id IS NOT NULL AND stars IN (1, 2, 4, 5) AND regexp_matches(text, '\pL')
QUALIFY row_number() OVER (
    PARTITION BY business_id, side ORDER BY useful DESC NULLS LAST, day DESC NULLS LAST, review_id
) = 1
