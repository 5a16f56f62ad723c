WITH quarters AS (
    SELECT business_id, date_trunc('quarter', date)::DATE AS quarter_start,
           count(*) FILTER (sentiment_score = 1) AS positive_tips,
           count(*) FILTER (sentiment_score = 0) AS neutral_tips,
           count(*) FILTER (sentiment_score = -1) AS negative_tips,
           avg(sentiment_score) AS avg_sentiment
    FROM kept_tips JOIN text_sentiments USING (text)
    GROUP BY ALL
)
SELECT this.*, earlier.avg_sentiment AS previous_avg_sentiment
FROM quarters this
LEFT JOIN quarters earlier
       ON earlier.business_id = this.business_id
      AND earlier.quarter_start = this.quarter_start - INTERVAL 3 MONTH
