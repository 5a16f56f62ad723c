SELECT stars, sentiment_score, count(*) AS num_reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY stars) AS share,
       avg(length(text)) AS avg_text_length
FROM single_reviews JOIN text_sentiments USING (text)
WHERE stars IS NOT NULL
GROUP BY stars, sentiment_score
