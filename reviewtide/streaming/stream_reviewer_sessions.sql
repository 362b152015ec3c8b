WITH marked AS (
    SELECT *, epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY username ORDER BY "timestamp") AS pause
    FROM reviews_for_ml
    WHERE username IS NOT NULL AND "timestamp" IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY username ORDER BY "timestamp") AS session FROM marked
)
SELECT username, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS row_count,
       count(DISTINCT review_id) AS review_count, count(DISTINCT product) AS product_count
FROM numbered
GROUP BY username, session
