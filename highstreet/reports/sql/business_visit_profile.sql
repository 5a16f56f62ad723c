WITH
hours AS (
    SELECT business_id, hour(moment) AS period FROM visits GROUP BY business_id, period
    QUALIFY rank() OVER (PARTITION BY business_id ORDER BY count(*) DESC) = 1
),
days AS (
    SELECT business_id, dayname(moment) AS peak_day FROM visits GROUP BY business_id, peak_day
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY count(*) DESC, peak_day) = 1
),
months AS (
    SELECT business_id, month(moment)::INT AS peak_month, count(*) AS in_month,
           sum(count(*)) OVER (PARTITION BY business_id)::BIGINT AS total_check_ins
    FROM visits GROUP BY business_id, peak_month
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY count(*) DESC, peak_month) = 1
)
SELECT business_id, total_check_ins, string_agg(period, ',' ORDER BY period) AS peak_hours,
       peak_day, peak_month, (in_month / total_check_ins * 100)::FLOAT AS peak_month_percentage
FROM hours JOIN days USING (business_id) JOIN months USING (business_id)
GROUP BY ALL
