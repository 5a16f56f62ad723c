SELECT city, vibe,
       row_number() OVER (
           PARTITION BY city, vibe ORDER BY count(DISTINCT user_id) DESC, business_id
       )::INT AS place,
       business_id, count(DISTINCT user_id) AS reviewers
FROM (SELECT *, unnest(vibe_keywords) AS vibe FROM reviews JOIN text_vibes USING (text))
JOIN business_cities USING (business_id)
WHERE stars >= 4 AND user_id IS NOT NULL AND vibe <> 'undefined'
GROUP BY city, vibe, business_id
QUALIFY place <= 5
