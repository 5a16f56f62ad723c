WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM reviewed QUALIFY size >= 3
)
SELECT a.user_id AS user_id_a, b.user_id AS user_id_b, count(*) AS shared_businesses,
       count(*) / (max(a.size + b.size) - count(*)) AS similarity
FROM sized a JOIN sized b ON a.business_id = b.business_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id
HAVING similarity >= 0.5
