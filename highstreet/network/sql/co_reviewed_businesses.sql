WITH
sized AS (SELECT *, count(*) OVER (PARTITION BY business_id) AS size FROM reviewed),
pairs AS (
    SELECT a.business_id, b.business_id AS other_business_id, count(*) AS shared_users,
           count(*) / (max(a.size + b.size) - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY ALL
)
SELECT business_id,
       row_number() OVER (
           PARTITION BY business_id ORDER BY similarity DESC, other_business_id
       )::INT AS place,
       other_business_id, shared_users, similarity
FROM pairs
WHERE shared_users >= 3
QUALIFY place <= 5
