SELECT * EXCLUDE (address, attributes, business_id, hours, is_open, review_count)
FROM ranked_listings
