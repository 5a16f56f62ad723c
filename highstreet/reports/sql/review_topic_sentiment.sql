WITH
sentences AS (
    SELECT review_id, business_id, unnest(parts) AS sentence, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, regexp_split_to_array(text, '[.!?]') AS parts FROM single_reviews)
    WHERE business_id IS NOT NULL
),
tokens AS (SELECT *, unnest(regexp_extract_all(lower(sentence), '[a-z]+')) AS word FROM sentences),
means AS (
    SELECT review_id, place, avg(polarity) AS mean
    FROM tokens JOIN sentiment_words USING (word) GROUP BY ALL
),
mentioned AS (
    SELECT DISTINCT review_id, business_id, place, topic FROM tokens JOIN topic_terms ON term = word
)
SELECT business_id, topic, count(*) AS mentions,
       count(*) FILTER (mean > 0.1) AS positive_mentions,
       count(*) FILTER (mean < -0.1) AS negative_mentions,
       count(DISTINCT review_id) AS num_reviews
FROM mentioned LEFT JOIN means USING (review_id, place)
GROUP BY ALL
