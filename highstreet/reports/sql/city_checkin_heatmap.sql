SELECT city, dayname(moment) AS day_of_week, hour(moment)::INT AS check_in_hour,
       count(*) AS check_ins, count(DISTINCT business_id) AS active_businesses,
       count(*) / sum(count(*)) OVER (PARTITION BY city) * 100 AS percentage
FROM visits LEFT JOIN business_cities USING (business_id)
GROUP BY city, day_of_week, check_in_hour
