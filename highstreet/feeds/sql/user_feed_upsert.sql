WITH versions AS (
    SELECT user_id, review_count, fans, average_stars, NULL::BIGINT AS line_id
    FROM user_profiles WHERE user_id IS NOT NULL
    UNION ALL
    SELECT record ->> 'user_id',
           try_cast(record ->> 'review_count' AS BIGINT),
           CASE WHEN json_type(record, 'fans') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(record ->> 'fans' AS BIGINT) END,
           try_cast((record -> 'average_stars')::VARCHAR AS DOUBLE),
           line_id
    FROM feed_objects
    WHERE entity = 'user' AND json_type(record, 'user_id') = 'VARCHAR'
      AND json_type(record, 'review_count') IN ('BIGINT', 'UBIGINT')
)
SELECT * FROM versions
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY line_id DESC NULLS LAST, review_count DESC NULLS LAST, fans DESC NULLS LAST,
             average_stars DESC NULLS LAST
) = 1
