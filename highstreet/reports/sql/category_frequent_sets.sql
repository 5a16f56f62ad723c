WITH RECURSIVE
total AS (SELECT count(DISTINCT business_id) FROM business_categories),
labels AS (
    SELECT *, count(*) OVER (PARTITION BY category) / (FROM total) AS share FROM business_categories
),
subsets AS (
    SELECT business_id, [category] AS members, share AS by_chance FROM labels
    UNION ALL
    SELECT business_id, list_append(members, category), by_chance * share
    FROM subsets JOIN labels USING (business_id)
    WHERE category > members[-1] AND len(members) < 4
)
SELECT array_to_string(members, ', ') AS category_set, len(members)::INT AS set_size,
       count(*) AS num_businesses, count(*) / (FROM total) / min(by_chance) AS lift
FROM subsets
WHERE len(members) > 1
GROUP BY members
HAVING count(*) >= 3 AND count(*) * 500 >= (FROM total)
