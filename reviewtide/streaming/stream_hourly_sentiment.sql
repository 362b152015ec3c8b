SELECT date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, category,
       count(*) AS review_count,
       count(*) FILTER (sentiment_bias = 'negative') AS negative_count,
       count(*) FILTER (sentiment_bias = 'positive') AS positive_count,
       count(*) FILTER (sentiment_bias = 'neutral') AS neutral_count,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating
FROM reviews_for_ml
WHERE "timestamp" IS NOT NULL
GROUP BY hour_start, category
