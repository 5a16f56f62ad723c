WITH counted AS (
    SELECT word, count(*) FILTER (stars > 3) AS positive_reviews,
           count(*) FILTER (stars < 3) AS negative_reviews
    FROM review_words WHERE stars IN (1, 2, 4, 5) GROUP BY word HAVING count(*) >= 20
),
rates AS (
    SELECT *,
        positive_reviews
            / (SELECT nullif(count(text), 0) FROM single_reviews WHERE stars IN (4, 5)) AS p,
        negative_reviews
            / (SELECT nullif(count(text), 0) FROM single_reviews WHERE stars IN (1, 2)) AS n
    FROM counted
)
SELECT word, positive_reviews, negative_reviews, (p - n) / (p + n) AS polarity,
       sentiment_words.polarity AS listed_polarity
FROM rates LEFT JOIN sentiment_words USING (word)
WHERE p + n IS NOT NULL
