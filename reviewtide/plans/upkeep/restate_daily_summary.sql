SELECT ("timestamp" AT TIME ZONE 'UTC')::DATE AS review_date, category, count(*) AS review_count,
       count(*) FILTER (processed_at >= TIMESTAMPTZ '2024-01-15 12:00:00Z') AS added_count,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating,
       CASE added_count WHEN 0 THEN 'unchanged' WHEN review_count THEN 'new' ELSE 'restated' END AS status
FROM reviews_for_ml
GROUP BY review_date, category
