SELECT reviews_for_ml.*, predicted_sentiment_bias,
       CASE WHEN isfinite(probs[1].prob) THEN probs[1].prob END AS p_negative,
       CASE WHEN isfinite(probs[2].prob) THEN probs[2].prob END AS p_positive,
       CASE WHEN p_negative > 0.7 THEN 'very negative' WHEN p_negative > 0.5 THEN 'negative'
            WHEN p_positive > 0.7 THEN 'very positive' WHEN p_positive > 0.5 THEN 'positive'
            ELSE 'neutral' END AS sentiment_category,
       p_positive - p_negative AS sentiment_score,
       sentiment_bias = predicted_sentiment_bias AS sentiment_match
FROM reviews_for_ml JOIN review_predictions USING (review_id)
