-- Each usable class probability of each prediction, once for every labelled row of its review.
SELECT label, prob, label = sentiment_bias AS is_hit
FROM (SELECT sentiment_bias, unnest(probs, recursive := true) FROM review_predictions JOIN reviews_for_ml USING (review_id))
WHERE sentiment_bias IN ('negative', 'positive', 'neutral')
  AND label IN ('negative', 'positive', 'neutral') AND prob BETWEEN 0 AND 1
