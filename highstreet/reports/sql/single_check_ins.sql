SELECT business_id, moment AS "timestamp", moment::DATE AS check_in_date,
       hour(moment)::INT AS check_in_hour
FROM listed_visits
