WITH
delivered AS (
    SELECT record ->> 'business_id' AS business_id,
           unnest(string_split(record ->> 'date', ', ')) AS piece
    FROM feed_objects
    WHERE entity = 'checkin' AND json_type(record, 'business_id') = 'VARCHAR'
      AND json_type(record, 'date') = 'VARCHAR'
),
seen AS (
    SELECT business_id, moment FROM visits
    UNION
    SELECT business_id, try_strptime(
        regexp_extract(piece, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
    )
    FROM delivered
)
SELECT business_id, date_trunc('month', moment)::DATE AS month_start, count(*) AS check_ins,
       max(moment) AS last_check_in
FROM seen
WHERE moment IS NOT NULL
GROUP BY ALL
