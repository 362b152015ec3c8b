SELECT date_trunc('week', "timestamp" AT TIME ZONE 'UTC')::DATE AS week_start, label,
       count(*) FILTER (sentiment_bias = label) AS label_rows,
       count(*) FILTER (predicted_sentiment_bias = label) AS predicted_rows,
       count(*) FILTER (sentiment_bias = label AND predicted_sentiment_bias = label) AS correct_rows,
       correct_rows / nullif(predicted_rows, 0) AS class_precision,
       correct_rows / nullif(label_rows, 0) AS class_recall,
       2 * correct_rows / nullif(label_rows + predicted_rows, 0) AS f1,
       count(*) FILTER (sentiment_bias = predicted_sentiment_bias) / count(*) AS week_accuracy
FROM (SELECT *, unnest(['negative', 'positive', 'neutral']) AS label FROM processed_reviews)
WHERE "timestamp" IS NOT NULL AND sentiment_bias IN ('negative', 'positive', 'neutral')
GROUP BY week_start, label
