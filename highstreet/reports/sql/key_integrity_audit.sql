WITH
links (link, target) AS (
    VALUES ('checkins.business_id', 'business'), ('tips.business_id', 'business'),
           ('reviews.business_id', 'business'), ('tips.user_id', 'user'),
           ('reviews.user_id', 'user'), ('user_profiles.friends', 'user')
),
refs (link, id) AS (
    SELECT 'checkins.business_id', business_id FROM checkins
    UNION ALL SELECT 'tips.business_id', business_id FROM tips
    UNION ALL SELECT 'reviews.business_id', business_id FROM reviews
    UNION ALL SELECT 'tips.user_id', user_id FROM tips
    UNION ALL SELECT 'reviews.user_id', user_id FROM reviews
    UNION ALL SELECT 'user_profiles.friends', friend_id FROM named_friends
              WHERE friend_id NOT IN ('None', '')
),
targets (target, id, matches) AS (
    SELECT 'business', business_id, count(*) FROM businesses GROUP BY business_id
    UNION ALL SELECT 'user', user_id, count(*) FROM user_profiles GROUP BY user_id
)
SELECT links.link, count(refs.link) AS total_refs, count(refs.link) - count(refs.id) AS null_refs,
       count(refs.id) FILTER (matches IS NULL) AS orphan_refs,
       count(DISTINCT refs.id) FILTER (matches IS NULL) AS orphan_ids,
       count(*) FILTER (matches > 1) AS ambiguous_refs
FROM links LEFT JOIN refs USING (link) LEFT JOIN targets USING (target, id)
GROUP BY links.link
