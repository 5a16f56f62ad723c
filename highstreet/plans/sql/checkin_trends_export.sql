SELECT 'total' AS trend, business_id, NULL::INT AS period, count(*) AS check_ins
FROM listed_visits GROUP BY business_id
UNION ALL SELECT 'monthly', business_id, check_in_month, monthly_check_ins FROM visit_months
UNION ALL SELECT 'hourly', business_id, check_in_hour, hourly_check_ins FROM visit_hours
