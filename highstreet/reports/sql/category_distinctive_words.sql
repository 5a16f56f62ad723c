WITH
overall AS (SELECT word, count(*) AS all_reviews FROM review_words GROUP BY word),
inside AS (
    SELECT category, word, count(*) AS category_reviews
    FROM review_words JOIN business_categories USING (business_id) GROUP BY ALL
)
SELECT category,
       row_number() OVER (
           PARTITION BY category
           ORDER BY category_reviews / all_reviews DESC, category_reviews DESC, word
       )::INT AS place,
       word, category_reviews, all_reviews, category_reviews / all_reviews AS concentration
FROM inside JOIN overall USING (word)
WHERE category_reviews >= 10
QUALIFY place <= 20
