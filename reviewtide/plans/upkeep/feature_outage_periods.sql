WITH silences AS (
    SELECT lag(processed_at) OVER (ORDER BY processed_at) AS silent_from, processed_at AS silent_until
    FROM (SELECT DISTINCT processed_at FROM reviews_for_ml WHERE processed_at IS NOT NULL)
)
SELECT silent_from, silent_until, (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS silent_seconds,
       count(*) AS missed_rows, count(DISTINCT review_id) AS missed_reviews
FROM silences JOIN raw_reviews ON ingested_at > silent_from AND ingested_at < silent_until
WHERE silent_seconds > 600 AND review_id NOT IN (SELECT review_id FROM reviews_for_ml)
GROUP BY silent_from, silent_until
