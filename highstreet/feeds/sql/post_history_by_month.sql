WITH delivered AS (
    SELECT entity, line_id,
           [CASE WHEN json_type(record, name) = 'VARCHAR' THEN json_extract_string(record, name) END
            FOR name IN ['review_id', 'user_id', 'business_id', 'text', 'date']] AS strings
    FROM feed_objects WHERE entity IN ('review', 'tip')
),
versions AS (
    SELECT 'review' AS entity, review_id, user_id, business_id, text, date, NULL::BIGINT AS line_id
    FROM reviews
    UNION ALL
    SELECT 'tip', NULL, user_id, business_id, text, date, NULL FROM tips
    UNION ALL
    SELECT entity, CASE WHEN entity = 'review' THEN strings[1] END,
           strings[2], strings[3], strings[4], strings[5], line_id
    FROM delivered
)
SELECT entity,
       date_trunc('month', try_strptime(regexp_extract(date, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d'))::DATE
           AS month_start,
       review_id, user_id, business_id, text, date, line_id
FROM versions
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND text IS NOT NULL
  AND month_start IS NOT NULL AND (entity = 'tip' OR review_id IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY CASE WHEN entity = 'tip' THEN [user_id, business_id, text, date] ELSE [review_id] END
    ORDER BY line_id DESC NULLS LAST
) = 1
