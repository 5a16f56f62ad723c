SELECT * FROM scored_listings
