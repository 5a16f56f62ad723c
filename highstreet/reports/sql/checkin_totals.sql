SELECT business_id, count(*) AS total_check_ins FROM listed_visits GROUP BY business_id
