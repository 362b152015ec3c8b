WITH periods AS (
    SELECT product, rating,
           time_bucket(INTERVAL 15 MINUTE, "timestamp" AT TIME ZONE 'UTC') - to_minutes(unnest([0, 15, 30, 45])) AS utc_start
    FROM reviews_for_ml
    WHERE product IS NOT NULL AND "timestamp" IS NOT NULL AND rating BETWEEN 1 AND 5
)
SELECT product, utc_start AT TIME ZONE 'UTC' AS period_start, count(*) AS review_count,
       count(*) FILTER (rating <= 2) AS low_count
FROM periods
GROUP BY product, utc_start
HAVING low_count >= 5 AND 2 * low_count > review_count
