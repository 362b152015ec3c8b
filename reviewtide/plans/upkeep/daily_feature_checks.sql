SELECT (processed_at AT TIME ZONE 'UTC')::DATE AS processed_date, count(*) AS row_count,
       count(*) - count(DISTINCT review_id) AS repeated_rows,
       count(*) FILTER (review_text IS NULL OR NOT regexp_matches(review_text, '\p{L}')) AS no_text,
       count(*) FILTER (rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS bad_rating,
       count(*) FILTER (sentiment_bias IS NULL OR sentiment_bias NOT IN ('negative', 'positive', 'neutral')) AS no_label,
       count(*) FILTER (
           (sentiment_bias = 'negative' AND rating IN (3, 4, 5))
           OR (sentiment_bias = 'neutral' AND rating IN (1, 2, 4, 5))
           OR (sentiment_bias = 'positive' AND rating IN (1, 2, 3))
       ) AS label_conflicts,
       count(*) FILTER (category IS NULL OR category NOT IN (
           'Hotels', 'Restaurants', 'Attractions', 'Tours', 'Transportation',
           'Beaches', 'Museums', 'Adventure', 'Cruises', 'Resorts'
       )) AS bad_category,
       count(*) FILTER ("timestamp" IS NULL OR "timestamp" > processed_at) AS bad_time
FROM reviews_for_ml
GROUP BY processed_date
