WITH to_score AS (SELECT * FROM reviews_for_ml), scores AS MATERIALIZED ${scores_by_version}
SELECT older.sentiment_category AS old_band, newer.sentiment_category AS new_band, count(*) AS review_count,
       avg(abs(newer.sentiment_score - older.sentiment_score)) AS mean_abs_change
FROM scores AS newer JOIN scores AS older USING (row_id)
WHERE newer.recency = 1 AND older.recency = 2
GROUP BY ALL
