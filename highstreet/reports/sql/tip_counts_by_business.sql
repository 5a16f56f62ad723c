SELECT business_id, count(*) AS "count" FROM kept_tips GROUP BY business_id
