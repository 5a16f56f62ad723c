WITH
established AS (
    SELECT *, review_count * stars AS popularity_score
    FROM businesses
    WHERE is_open = 1 AND review_count > 100
      AND business_id IS NOT NULL AND name IS NOT NULL AND categories IS NOT NULL
      AND NOT isnan(latitude) AND NOT isnan(longitude) AND hours IS NOT NULL
),
scored_listings AS (
    SELECT * EXCLUDE (labels, popularity_score) REPLACE (labels AS categories),
           labels[1] AS main_category, popularity_score,
           stars + review_count + len(labels) AS suggestion_probability
    FROM (SELECT *, string_split(categories, ', ') AS labels FROM established)
),
published_listings AS (
    SELECT * EXCLUDE (labels, popularity_score) REPLACE (labels AS categories),
           labels[1] AS main_category, popularity_score,
           stars + review_count + len(labels) AS suggestion_probability
    FROM (SELECT *, string_split(categories, ',') AS labels FROM established)
),
ranked_listings AS (
    SELECT *,
           rank() OVER (PARTITION BY city ORDER BY popularity_score DESC NULLS LAST)::INT
               AS popularity_rank_city,
           ((popularity_score - min(popularity_score) OVER ())
               / nullif(max(popularity_score) OVER () - min(popularity_score) OVER (), 0))::FLOAT
               AS normalized_popularity
    FROM published_listings
),
business_folder AS (
    SELECT * FROM published_listings
    UNION ALL BY NAME
    SELECT * EXCLUDE (address, attributes, business_id, hours, is_open, review_count)
    FROM ranked_listings
    UNION ALL BY NAME
    SELECT city, count(*) AS num_businesses, avg(stars) AS average_rating,
           sum(review_count)::BIGINT AS total_reviews,
           max(popularity_score) AS max_popularity_score,
           avg(popularity_score) AS avg_popularity_score
    FROM published_listings GROUP BY city
    UNION ALL BY NAME
    SELECT main_category, count(*) AS num_businesses, avg(stars) AS average_rating,
           sum(review_count)::BIGINT AS total_reviews
    FROM published_listings GROUP BY main_category
),
business_cities AS (
    SELECT business_id, min(city) AS city
    FROM businesses WHERE business_id IS NOT NULL AND city IS NOT NULL GROUP BY business_id
),
business_categories AS (
    SELECT DISTINCT business_id, trim(piece, ' ') AS category
    FROM (SELECT business_id, unnest(string_split(categories, ',')) AS piece FROM businesses)
    WHERE business_id IS NOT NULL AND trim(piece, ' ') <> ''
),
written_hours AS (
    SELECT business_id, unnest(range(1, 8)) AS weekday,
           unnest([hours.monday, hours.tuesday, hours.wednesday, hours.thursday, hours.friday,
                   hours.saturday, hours.sunday]) AS span
    FROM businesses WHERE business_id IS NOT NULL
),
opening_spans AS (
    SELECT business_id, weekday, n[1] * 60 + n[2] AS opens, n[3] * 60 + n[4] AS closes
    FROM (SELECT *, try_cast(regexp_split_to_array(span, '[:-]') AS INT[]) AS n FROM written_hours)
    WHERE regexp_full_match(span, '\d\d?:\d\d?-\d\d?:\d\d?')
      AND n[1] < 24 AND n[2] < 60 AND n[3] < 24 AND n[4] < 60
),
located_listings AS (
    SELECT *, radians(latitude) AS phi, radians(longitude) AS theta
    FROM businesses
    WHERE business_id IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
business_positions AS (
    SELECT business_id, phi, theta
    FROM located_listings
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY latitude, longitude) = 1
),
distances_up_to_1_km AS (
    SELECT a.business_id, b.business_id AS other_id,
           2 * 6371000 * asin(least(1, sqrt(
               sin((a.phi - b.phi) / 2) ** 2
               + cos(a.phi) * cos(b.phi) * sin((a.theta - b.theta) / 2) ** 2
           ))) AS metres
    FROM business_positions a
    JOIN business_positions b ON b.phi BETWEEN a.phi - 1 / 6371 AND a.phi + 1 / 6371
    WHERE a.business_id <> b.business_id AND metres <= 1000
),
listed_visits AS (
    SELECT business_id, piece,
           try_strptime(
               regexp_extract(piece, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
           ) AS moment
    FROM (SELECT business_id, unnest(string_split(date, ', ')) AS piece FROM checkins)
),
visits AS (
    SELECT business_id, moment, moment::DATE AS day
    FROM listed_visits WHERE business_id IS NOT NULL AND moment IS NOT NULL
),
visit_months AS (
    SELECT business_id, month(moment)::INT AS check_in_month, count(*) AS monthly_check_ins,
           (count(*) / sum(count(*)) OVER (PARTITION BY business_id) * 100)::FLOAT
               AS monthly_percentage
    FROM listed_visits GROUP BY business_id, check_in_month
),
visit_hours AS (
    SELECT business_id, hour(moment)::INT AS check_in_hour, count(*) AS hourly_check_ins
    FROM listed_visits GROUP BY ALL
),
visit_peak_hours AS (
    SELECT * FROM visit_hours
    QUALIFY hourly_check_ins = max(hourly_check_ins) OVER (PARTITION BY business_id)
),
visit_weekdays AS (
    SELECT business_id, dayname(moment) AS day_of_week, count(*) AS daily_check_ins,
           CASE WHEN row_number() OVER (
               PARTITION BY business_id ORDER BY daily_check_ins DESC, day_of_week NULLS LAST
           ) = 1 THEN day_of_week END AS peak_day
    FROM listed_visits GROUP BY business_id, day_of_week
),
dated_tips AS (
    SELECT *,
           try_strptime(regexp_extract(date, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')::DATE AS day,
           try_strptime(
               regexp_extract(date, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
           ) AS moment
    FROM tips
),
kept_tips AS (
    SELECT user_id, business_id, text, day AS date, compliment_count
    FROM dated_tips
    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND text IS NOT NULL AND year(day) > 2016
),
single_reviews AS (
    SELECT DISTINCT *,
           try_strptime(regexp_extract(date, '^\d{4}-\d\d-\d\d'), '%Y-%m-%d')::DATE AS day,
           try_strptime(
               regexp_extract(date, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
           ) AS moment
    FROM reviews
),
review_words AS (
    SELECT DISTINCT review_id, business_id, stars,
           unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word
    FROM reviews
),
reviewed AS (
    SELECT DISTINCT user_id, business_id
    FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL
),
texts AS (SELECT text FROM tips UNION SELECT text FROM reviews),
text_sentiments AS (
    SELECT text,
           CASE WHEN avg(polarity) > 0.1 THEN 1 WHEN avg(polarity) < -0.1 THEN -1 ELSE 0 END
               AS sentiment_score
    FROM (SELECT text, unnest(regexp_split_to_array(lower(text), '[^a-z]+')) AS word FROM texts)
    LEFT JOIN sentiment_words USING (word)
    GROUP BY text
),
-- The standard vibes in their order, each with the keywords that signal it.
vibe_patterns (position, vibe, pattern) AS (
    VALUES (1, 'adventure', 'thrilling|daring|unpredictable|memorable|transformative|adventure'),
           (2, 'peaceful', 'tranquil|serene|placid|quiet|calming'),
           (3, 'mindful', 'attentive|conscious|present|thoughtful|intentional'),
           (4, 'playful', 'fun|silly|goofy|cheeky|happy'),
           (5, 'chill', 'relaxed|easygoing|cool|mellow|chill'),
           (6, 'romantic', 'lovely|sweet|passionate|tender|romantic'),
           (7, 'nostalgic', 'sentimental|yearning|old time|dreamy|nostalgic')
),
text_vibes AS (
    SELECT text, list(coalesce(vibe, 'undefined') ORDER BY position) AS vibe_keywords
    FROM texts LEFT JOIN vibe_patterns ON regexp_matches(lower(text), pattern)
    GROUP BY text
),
labelled_tips AS (
    SELECT kept_tips.*, vibe_keywords, sentiment_score, length(text)::INT AS tip_length
    FROM kept_tips JOIN text_vibes USING (text) JOIN text_sentiments USING (text)
),
scored_profiles AS (
    SELECT user_id, name, reviews AS review_count, friend_count,
           CASE WHEN reviews >= 0 THEN ln(reviews + 1.0) + ln(friend_count + 1.0) END
               AS activity_score,
           CASE WHEN activity_score > 4 THEN 'High' WHEN activity_score > 2 THEN 'Medium'
                ELSE 'Low' END AS user_tier
    FROM (
        SELECT user_id, name, try_cast(review_count AS INT) AS reviews,
               len(string_split(friends, ', '))::INT AS friend_count
        FROM user_profiles
    )
),
active_profiles AS (
    SELECT * FROM scored_profiles
    WHERE user_id IS NOT NULL AND name IS NOT NULL AND review_count > 20 AND friend_count >= 10
),
users AS (SELECT DISTINCT user_id FROM user_profiles WHERE user_id IS NOT NULL),
named_friends AS (
    SELECT user_id, unnest(string_split(friends, ', ')) AS friend_id FROM user_profiles
),
friendships AS (
    SELECT user_id, friend_id
    FROM (SELECT * FROM named_friends UNION SELECT friend_id, user_id FROM named_friends)
    WHERE user_id <> friend_id AND user_id IN (FROM users) AND friend_id IN (FROM users)
),
feed_objects AS (
    SELECT *,
           CASE WHEN json_valid(raw_line) AND ltrim(raw_line) LIKE '{%' THEN raw_line::JSON END
               AS record
    FROM feed_lines
)
