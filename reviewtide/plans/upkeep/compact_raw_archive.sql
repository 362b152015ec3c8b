SELECT * EXCLUDE (ingested_at), min(ingested_at) AS ingested_at, count(*) AS copies,
       (created_at AT TIME ZONE 'UTC')::DATE AS created_date
FROM raw_reviews
GROUP BY ALL
