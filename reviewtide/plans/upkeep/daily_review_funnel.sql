WITH predicted AS (SELECT review_id FROM review_predictions WHERE predicted_sentiment_bias IS NOT NULL),
sightings AS (
    SELECT review_id, ingested_at AS stored_at FROM raw_reviews
    UNION ALL SELECT review_id, processed_at FROM reviews_for_ml
    UNION ALL SELECT review_id, NULL FROM predicted
    UNION ALL SELECT review_id, NULL FROM processed_reviews
),
reviews AS (
    SELECT (first_at AT TIME ZONE 'UTC')::DATE AS stored_date,
           review_id IN (SELECT review_id FROM raw_reviews) AS is_archived,
           review_id IN (SELECT review_id FROM reviews_for_ml) AS is_featured,
           review_id IN (SELECT review_id FROM predicted) AS is_predicted,
           review_id IN (SELECT review_id FROM processed_reviews) AS is_reported
    FROM (SELECT review_id, min(stored_at) AS first_at FROM sightings GROUP BY review_id)
)
SELECT stored_date, count(*) AS review_count,
       count(*) FILTER (is_archived) AS archived_count, count(*) FILTER (is_featured) AS featured_count,
       count(*) FILTER (is_predicted) AS predicted_count, count(*) FILTER (is_reported) AS reported_count,
       count(*) FILTER (is_archived AND is_featured AND is_predicted AND is_reported) AS complete_count
FROM reviews
GROUP BY stored_date
