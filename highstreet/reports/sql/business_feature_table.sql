WITH measures AS (
    SELECT business_id, max(stars) AS r, max(popularity_score) AS p, max(len(categories)) AS b,
           (SELECT count(*) FROM listed_visits WHERE business_id = listing.business_id) AS v,
           (SELECT count(*) FROM tips WHERE business_id = listing.business_id) AS t
    FROM scored_listings listing
    GROUP BY business_id
)
SELECT business_id,
    ((r - min(r) OVER ()) / nullif(max(r) OVER () - min(r) OVER (), 0))::FLOAT AS scaled_rating,
    ((p - min(p) OVER ()) / nullif(max(p) OVER () - min(p) OVER (), 0))::FLOAT AS scaled_popularity,
    ((b - min(b) OVER ()) / nullif(max(b) OVER () - min(b) OVER (), 0))::FLOAT AS scaled_breadth,
    ((v - min(v) OVER ()) / nullif(max(v) OVER () - min(v) OVER (), 0))::FLOAT AS scaled_visits,
    ((t - min(t) OVER ()) / nullif(max(t) OVER () - min(t) OVER (), 0))::FLOAT AS scaled_tips
FROM measures
