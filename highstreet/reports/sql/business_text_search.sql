WITH written AS (
    SELECT business_id, unnest(regexp_extract_all(lower(text), '[a-z]+')) AS term
    FROM (SELECT business_id, text FROM single_reviews UNION ALL SELECT business_id, text FROM tips)
    WHERE business_id IS NOT NULL
),
lengths AS (
    SELECT business_id, count(*) / avg(count(*)) OVER () AS relative, count(*) OVER () AS total
    FROM written GROUP BY business_id
),
postings AS (
    SELECT business_id, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n
    FROM written GROUP BY business_id, term
),
scores AS (
    SELECT topic, business_id,
           sum(ln(1 + (total - n + 0.5) / (n + 0.5))
               * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * relative))) AS score
    FROM postings
    JOIN (SELECT DISTINCT * FROM topic_terms) USING (term)
    JOIN lengths USING (business_id)
    GROUP BY ALL
)
SELECT topic, city,
       row_number() OVER (PARTITION BY topic, city ORDER BY round(score, 9) DESC, business_id)::INT
           AS place,
       business_id, score
FROM scores JOIN business_cities USING (business_id)
QUALIFY place <= 10
