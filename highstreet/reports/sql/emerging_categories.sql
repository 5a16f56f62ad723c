WITH
dated AS (
    SELECT business_id, year(day)::INT AS check_in_year,
           count(*) OVER (PARTITION BY year(day)) AS in_year
    FROM visits
),
shares AS (
    SELECT category, check_in_year, count(*) AS check_ins, count(*) / max(in_year) AS share
    FROM dated JOIN business_categories USING (business_id) GROUP BY ALL
)
SELECT this.*, this.share / earlier.share AS share_ratio,
       rank() OVER (PARTITION BY this.check_in_year ORDER BY this.check_ins DESC)::INT AS year_rank
FROM shares this
LEFT JOIN shares earlier
       ON earlier.category = this.category AND earlier.check_in_year = this.check_in_year - 1
