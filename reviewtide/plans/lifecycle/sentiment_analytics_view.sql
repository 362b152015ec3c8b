SELECT category, rating, sentiment_category, sentiment_score, sentiment_match, location, product, review_length,
       utc_time::DATE AS review_date, dayofweek(utc_time) + 1 AS day_of_week, hour(utc_time) AS hour_of_day,
       count(*) AS review_count
FROM (SELECT *, "timestamp" AT TIME ZONE 'UTC' AS utc_time FROM processed_reviews)
GROUP BY ALL
