SELECT review_id, username, product, category,
       CASE WHEN list_contains(keys, 'location') THEN location ELSE 'Unknown' END AS location,
       raw_rating AS rating, review_text,
       CASE WHEN list_contains(keys, 'sentiment_bias') THEN sentiment_bias ELSE 'unknown' END AS original_sentiment_bias,
       "timestamp" AS created_at, TIMESTAMPTZ '2024-02-01 00:00:00Z' AS ingested_at
FROM ${decoded_messages}
WHERE raw_reason IS NULL
