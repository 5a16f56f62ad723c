WITH judged AS (
    SELECT business_id, EXISTS (
        FROM opening_spans
        WHERE business_id = visit.business_id AND (
            (weekday = today AND clock >= opens AND (clock < closes OR closes <= opens))
            OR (weekday % 7 + 1 = today AND closes <= opens AND clock < closes)
        )
    ) AS inside
    FROM (SELECT *, isodow(day) AS today, hour(moment) * 60 + minute(moment) AS clock FROM visits)
        AS visit
    WHERE business_id IN (SELECT business_id FROM opening_spans)
)
SELECT business_id, count(*) AS total_check_ins, count(*) FILTER (NOT inside) AS outside_check_ins,
       outside_check_ins / total_check_ins AS outside_share
FROM judged
GROUP BY business_id
