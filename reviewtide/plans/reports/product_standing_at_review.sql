SELECT review_id, product, "timestamp", rating,
       count(stars) OVER earlier AS earlier_count, avg(stars) OVER earlier AS earlier_mean,
       count(stars) OVER last_week AS week_count, avg(stars) OVER last_week AS week_mean
FROM (SELECT *, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS stars FROM reviews_for_ml)
WHERE product IS NOT NULL AND "timestamp" IS NOT NULL
WINDOW earlier AS (PARTITION BY product ORDER BY epoch_us("timestamp") RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       last_week AS (PARTITION BY product ORDER BY epoch_us("timestamp") RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING)
