WITH counted AS (
    SELECT business_id, vibe, count(*) AS tip_count
    FROM (SELECT business_id, unnest(vibe_keywords) AS vibe FROM labelled_tips)
    GROUP BY ALL
)
SELECT *,
       tip_count / (SELECT count(*) FROM kept_tips WHERE business_id = c.business_id) AS share,
       vibe <> 'undefined' AND tip_count = (
           SELECT max(tip_count) FROM counted
           WHERE business_id = c.business_id AND vibe <> 'undefined'
       ) AS is_leading
FROM counted c
