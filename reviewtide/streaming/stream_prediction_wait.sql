SELECT r.review_id, processed_at, min(p.predicted_at) AS predicted_at,
       (epoch_us(min(p.predicted_at)) - epoch_us(processed_at)) / 1e6 AS wait_seconds
FROM reviews_for_ml AS r
LEFT JOIN review_predictions AS p
    ON p.review_id = r.review_id AND p.predicted_sentiment_bias IS NOT NULL
    AND epoch_us(p.predicted_at) - epoch_us(processed_at) BETWEEN 0 AND 7200000000
WHERE processed_at IS NOT NULL
GROUP BY r.review_id, processed_at
