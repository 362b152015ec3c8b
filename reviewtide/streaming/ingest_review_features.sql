SELECT review_id, username, product, category, location, rating, review_text, sentiment_bias, "timestamp",
       review_length, TIMESTAMPTZ '2024-02-01 00:00:00Z' AS processed_at
FROM ${decoded_messages}
WHERE features_reason IS NULL
