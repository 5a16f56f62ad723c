WITH rivals AS (
    SELECT DISTINCT near.*
    FROM distances_up_to_1_km near
    JOIN business_categories own ON own.business_id = near.business_id
    JOIN business_categories other ON other.business_id = other_id AND other.category = own.category
    WHERE metres <= 500 AND other_id IN (SELECT business_id FROM businesses WHERE is_open = 1)
)
SELECT business_id, count(other_id) AS competitors, min(metres) AS nearest_m
FROM business_positions LEFT JOIN rivals USING (business_id)
GROUP BY business_id
