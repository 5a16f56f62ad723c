WITH versions AS (
    SELECT business_id, stars, review_count, is_open, NULL::BIGINT AS line_id
    FROM businesses WHERE business_id IS NOT NULL
    UNION ALL
    SELECT record ->> 'business_id',
           try_cast((record -> 'stars')::VARCHAR AS DOUBLE),
           try_cast(record ->> 'review_count' AS BIGINT),
           CASE WHEN json_type(record, 'is_open') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(record ->> 'is_open' AS BIGINT) END,
           line_id
    FROM feed_objects
    WHERE entity = 'business' AND json_type(record, 'business_id') = 'VARCHAR'
      AND json_type(record, 'review_count') IN ('BIGINT', 'UBIGINT')
)
SELECT * FROM versions
QUALIFY row_number() OVER (
    PARTITION BY business_id
    ORDER BY line_id DESC NULLS LAST, review_count DESC NULLS LAST, stars DESC NULLS LAST,
             is_open DESC NULLS LAST
) = 1
