SELECT business_id, popularity_score,
       (SELECT count(*) FROM listed_visits WHERE business_id = b.business_id) AS total_check_ins,
       (SELECT count(*) FROM single_reviews WHERE business_id = b.business_id) AS reviews_on_file,
       (SELECT count(*) FROM kept_tips WHERE business_id = b.business_id) AS tip_count,
       (SELECT avg(sentiment_score) FROM kept_tips JOIN text_sentiments USING (text)
        WHERE business_id = b.business_id) AS avg_sentiment
FROM (SELECT business_id, max(popularity_score) AS popularity_score FROM established GROUP BY ALL) b
