WITH fields AS (
    SELECT DISTINCT *, unnest(json_keys(record)) AS field
    FROM (SELECT *, count(record) OVER (PARTITION BY entity) AS objects FROM feed_objects)
)
SELECT entity, field,
       CASE json_type(record, field)
           WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
           WHEN 'DOUBLE' THEN 'float' ELSE lower(json_type(record, field)) END AS json_type,
       count(*) AS line_count, count(*) / max(objects) AS share, min(line_id) AS first_line_id
FROM fields
GROUP BY ALL
