SELECT review_text, rating, review_length, sentiment_bias
FROM reviews_for_ml
WHERE sentiment_bias IN ('negative', 'positive', 'neutral')
