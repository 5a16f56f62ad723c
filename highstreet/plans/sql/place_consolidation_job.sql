WITH RECURSIVE
named AS (
    SELECT *, regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS plain
    FROM located_listings WHERE plain <> ''
),
matches AS (
    SELECT a.business_id, b.business_id AS other_id
    FROM named a JOIN named b ON b.phi BETWEEN a.phi - 1 / 6371 AND a.phi + 1 / 6371
    WHERE levenshtein(a.plain, b.plain) <= 1
      AND 2 * 6371000 * asin(least(1, sqrt(
              sin((a.phi - b.phi) / 2) ** 2
              + cos(a.phi) * cos(b.phi) * sin((a.theta - b.theta) / 2) ** 2
          ))) <= 100
),
linked (member, business_id) AS (
    SELECT DISTINCT business_id, business_id FROM businesses WHERE business_id IS NOT NULL
    UNION
    SELECT member, other_id FROM linked JOIN matches USING (business_id)
),
place_ids AS (
    SELECT member, first(business_id ORDER BY review_count DESC NULLS LAST, business_id) AS place_id
    FROM linked JOIN businesses USING (business_id) GROUP BY member
)
SELECT place_id, list(member ORDER BY member) AS business_ids,
       sum((SELECT count(DISTINCT review_id) FROM reviews WHERE business_id = member))::BIGINT
           AS num_reviews,
       sum((SELECT count(*) FROM tips WHERE business_id = member))::BIGINT AS tip_count,
       sum((SELECT count(*) FROM listed_visits WHERE business_id = member))::BIGINT
           AS total_check_ins
FROM place_ids GROUP BY place_id
