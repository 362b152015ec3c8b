WITH current_versions AS (
    SELECT * FROM reviews_for_ml
    QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY "timestamp" DESC NULLS LAST, processed_at DESC NULLS LAST, rating DESC NULLS LAST, product DESC NULLS LAST
    ) = 1
)
SELECT product, count(*) AS review_count, count(*) FILTER (rating BETWEEN 1 AND 5) AS rated_count,
       avg(rating) FILTER (rating BETWEEN 1 AND 5) AS mean_rating, max("timestamp") AS last_review_at
FROM current_versions
WHERE product IS NOT NULL
GROUP BY product
