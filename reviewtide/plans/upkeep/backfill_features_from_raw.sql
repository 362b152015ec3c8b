SELECT review_id, username, product, category, nullif(location, 'Unknown') AS location, rating, review_text,
       nullif(original_sentiment_bias, 'unknown') AS sentiment_bias, created_at AS "timestamp",
       length(review_text) AS review_length, TIMESTAMPTZ '2024-02-01 00:00:00Z' AS processed_at
FROM (SELECT DISTINCT * EXCLUDE (ingested_at) FROM raw_reviews)
WHERE review_id NOT IN (SELECT review_id FROM reviews_for_ml)
