WITH features AS (SELECT review_id, processed_at FROM reviews_for_ml),
scored AS (SELECT review_id, processed_at FROM processed_reviews),
kinds AS (
    SELECT 'feature' AS kind, * FROM features
    UNION ALL SELECT 'scored', * FROM scored
    UNION ALL SELECT 'unscored', * FROM (FROM features EXCEPT ALL FROM scored)
    UNION ALL SELECT 'surplus', * FROM (FROM scored EXCEPT ALL FROM features)
)
SELECT (processed_at AT TIME ZONE 'UTC')::DATE AS processed_date,
       count(*) FILTER (kind = 'feature') AS feature_rows, count(*) FILTER (kind = 'scored') AS scored_rows,
       count(*) FILTER (kind = 'unscored') AS unscored_rows, count(*) FILTER (kind = 'surplus') AS surplus_rows
FROM kinds
GROUP BY processed_date
