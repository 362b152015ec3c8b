WITH to_score AS (SELECT * FROM ${decoded_messages} WHERE features_reason IS NULL)
SELECT partition_id, msg_offset, review_id, predicted_sentiment_bias, sentiment_category, sentiment_score
FROM ${scores_by_version}
WHERE recency = 1
