WITH stored AS (
    SELECT 'raw' AS target, ingested_at AS stored_at FROM raw_reviews
    UNION ALL SELECT 'features', processed_at FROM reviews_for_ml
    UNION ALL SELECT 'scored', processed_at FROM processed_reviews
), dated AS (
    SELECT target, CAST(make_timestamp(epoch_us(stored_at)) AS DATE) AS stored_date,
           coalesce(stored_date + 1 <= DATE '2024-02-01' - 30, false) AS expired
    FROM stored
)
SELECT target, stored_date, expired,
       count(*) FILTER (expired) AS removed_rows,
       count(*) FILTER (NOT expired) AS kept_rows,
       count(*) FILTER (NOT expired) AS rows_on_disk
FROM dated
GROUP BY target, stored_date, expired
