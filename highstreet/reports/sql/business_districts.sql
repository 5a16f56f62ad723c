WITH RECURSIVE
neighbours AS MATERIALIZED (SELECT * FROM distances_up_to_1_km WHERE metres <= 200),
labels (business_id, label) USING KEY (business_id) AS (
    SELECT business_id, business_id FROM business_positions
    UNION ALL
    SELECT other_id, min(changed.label)
    FROM labels changed
    JOIN neighbours USING (business_id)
    JOIN recurring.labels known ON known.business_id = other_id AND changed.label < known.label
    GROUP BY other_id
)
SELECT business_id, CASE WHEN size >= 5 THEN label END AS district_id,
       CASE WHEN size >= 5 THEN size END AS district_size
FROM (SELECT *, count(*) OVER (PARTITION BY label) AS size FROM labels)
