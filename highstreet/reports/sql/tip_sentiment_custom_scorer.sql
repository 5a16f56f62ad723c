WITH
tokens AS (
    SELECT text, words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT DISTINCT text, regexp_extract_all(lower(text), '[a-z]+') AS words FROM tips)
),
means AS (
    SELECT text, avg(polarity * CASE WHEN words[place - 1] = 'not' THEN -0.5 ELSE 1 END) AS mean
    FROM tokens JOIN sentiment_words USING (word) GROUP BY text
)
SELECT user_id, business_id, date, text, coalesce(mean, 0) AS polarity,
       CASE WHEN mean > 0.1 THEN 1 WHEN mean < -0.1 THEN -1 ELSE 0 END AS sentiment_score
FROM kept_tips LEFT JOIN means USING (text)
