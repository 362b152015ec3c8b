-- The scored table, with the values that reports average set to null where they are unusable.
SELECT *, "timestamp" AT TIME ZONE 'UTC' AS utc_time,
       CASE WHEN isfinite(sentiment_score) THEN sentiment_score END AS score,
       CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS stars,
       coalesce(sentiment_category IN ('negative', 'very negative'), false) AS is_negative
FROM processed_reviews
