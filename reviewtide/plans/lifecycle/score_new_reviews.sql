WITH to_score AS (
    SELECT * FROM reviews_for_ml AS r
    WHERE NOT EXISTS (
        SELECT 1 FROM processed_reviews AS s
        WHERE s.review_id = r.review_id AND s.processed_at IS NOT DISTINCT FROM r.processed_at
    )
)
SELECT review_id, processed_at, predicted_sentiment_bias, sentiment_category, sentiment_score, sentiment_match
FROM ${scores_by_version}
WHERE recency = 1
