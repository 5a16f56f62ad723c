WITH activities AS (
    SELECT business_id, day FROM dated_tips
    UNION SELECT business_id, day FROM single_reviews
    UNION SELECT business_id,
                 try_strptime(regexp_extract(piece, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')::DATE
          FROM listed_visits
),
idleness AS (
    SELECT business_id, max(day) AS last_active,
           (max(max(day)) OVER () - max(day))::INT AS idle_days
    FROM activities WHERE business_id IS NOT NULL GROUP BY business_id
)
SELECT DISTINCT business_id, last_active, idle_days
FROM businesses LEFT JOIN idleness USING (business_id)
WHERE business_id IS NOT NULL AND is_open = 1 AND coalesce(idle_days > 365, true)
