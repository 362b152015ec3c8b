WITH to_score AS (
    SELECT DISTINCT review_id, review_text, rating, review_length, NULL AS sentiment_bias
    FROM reviews_for_ml
    WHERE review_id NOT IN (SELECT review_id FROM review_predictions WHERE predicted_sentiment_bias IS NOT NULL)
)
SELECT review_id, predicted_sentiment_bias, p_negative, p_positive, p_neutral,
       TIMESTAMPTZ '2024-02-01 00:00:00Z' AS predicted_at
FROM ${scores_by_version}
WHERE recency = 1
