WITH
cohorts AS (
    SELECT user_id,
           min(year(
               try_strptime(regexp_extract(member_since, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')
           ))::INT AS cohort_year
    FROM user_profiles WHERE user_id IS NOT NULL GROUP BY user_id
),
sizes AS (SELECT cohort_year, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
activity AS (
    SELECT user_id, year(day) AS active_year FROM single_reviews
    UNION SELECT user_id, year(day) FROM dated_tips
)
SELECT cohort_year, (active_year - cohort_year)::INT AS years_since, count(*) AS active_users,
       cohort_size, count(*) / cohort_size AS retention
FROM activity JOIN cohorts USING (user_id) JOIN sizes USING (cohort_year)
WHERE active_year >= cohort_year
GROUP BY cohort_year, years_since, cohort_size
