WITH
changes AS (
    SELECT record ->> 'business_id' AS business_id, received_at, line_id, record
    FROM feed_objects
    WHERE entity = 'business' AND json_type(record, 'business_id') = 'VARCHAR'
      AND json_type(record, 'review_count') IN ('BIGINT', 'UBIGINT')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY business_id ORDER BY received_at)
),
dumped AS (
    SELECT business_id, to_json(struct_pack(name, address, city, categories, stars, is_open)) record
    FROM businesses listing
    QUALIFY row_number() OVER (
        PARTITION BY business_id
        ORDER BY review_count DESC, stars DESC, is_open DESC, name DESC, address DESC, city DESC,
                 state DESC, postal_code DESC, latitude DESC, longitude DESC,
                 attributes IS NULL, categories DESC
    ) = 1
),
versions AS (
    SELECT *, unnest(['name', 'address', 'city', 'categories', 'stars', 'is_open']) AS field
    FROM (SELECT * FROM changes UNION ALL BY NAME SELECT * FROM dumped)
),
typed AS (
    SELECT *, CASE
        WHEN field = 'stars' THEN try_cast((record -> field)::VARCHAR AS DOUBLE)::VARCHAR
        WHEN field = 'is_open' AND json_type(record, field) LIKE '%BIGINT' THEN record ->> field
        WHEN field <> 'is_open' AND json_type(record, field) = 'VARCHAR' THEN record ->> field
    END AS new_value
    FROM versions
)
SELECT business_id, received_at, field, lag(new_value) OVER history AS old_value, new_value
FROM typed
WINDOW history AS (PARTITION BY business_id, field ORDER BY received_at NULLS FIRST)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
