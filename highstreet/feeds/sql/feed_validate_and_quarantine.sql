WITH
declared AS (
    SELECT 'business' AS entity, * FROM (DESCRIBE businesses)
    UNION ALL SELECT 'checkin', * FROM (DESCRIBE checkins)
    UNION ALL SELECT 'tip', * FROM (DESCRIBE tips)
    UNION ALL SELECT 'user', * FROM (DESCRIBE user_profiles)
    UNION ALL SELECT 'review', * FROM (DESCRIBE reviews)
),
required (entity, first_column) AS (
    VALUES ('business', 'business_id'), ('checkin', 'business_id'), ('tip', 'user_id'),
           ('user', 'user_id'), ('review', 'review_id')
),
mistyped AS (
    SELECT line_id
    FROM (
        SELECT *, json_type(record, column_name) AS found
        FROM feed_objects JOIN declared USING (entity)
    )
    WHERE found <> 'NULL' AND NOT CASE column_type
        WHEN 'VARCHAR' THEN found = 'VARCHAR'
        WHEN 'DOUBLE' THEN found IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        WHEN 'BIGINT' THEN found IN ('BIGINT', 'UBIGINT')
                       AND try_cast(record ->> column_name AS BIGINT) IS NOT NULL
        ELSE found = 'OBJECT' END
)
SELECT line_id, entity,
       CASE WHEN trim(raw_line, ' ') = '' THEN 'blank'
            WHEN record IS NULL THEN 'malformed'
            WHEN first_column IS NULL THEN 'unknown_entity'
            WHEN line_id IN (FROM mistyped) THEN 'mistyped'
            WHEN (record ->> first_column) IS NULL THEN 'incomplete'
            ELSE 'valid' END AS status
FROM feed_objects LEFT JOIN required USING (entity)
