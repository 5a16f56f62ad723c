WITH periods AS (
    SELECT business_id, count(*) FILTER (age < 90) AS recent_check_ins,
           count(*) FILTER (age BETWEEN 90 AND 179) AS earlier_check_ins
    FROM (SELECT business_id, max(day) OVER () - day AS age FROM visits)
    GROUP BY business_id
)
SELECT city,
       row_number() OVER (
           PARTITION BY city ORDER BY recent_check_ins - earlier_check_ins DESC, business_id
       )::INT AS place,
       business_id, recent_check_ins, earlier_check_ins
FROM periods JOIN business_cities USING (business_id)
WHERE recent_check_ins > earlier_check_ins
QUALIFY place <= 10
