WITH in_raw AS (
    SELECT review_id, username, product, category, rating, review_text, created_at FROM raw_reviews
), in_features AS (
    SELECT review_id, username, product, category, rating, review_text, "timestamp" FROM reviews_for_ml
), one_sided AS (
    (FROM in_raw EXCEPT FROM in_features) UNION ALL (FROM in_features EXCEPT FROM in_raw)
), counts AS (
    SELECT review_id, coalesce(r.n, 0) AS raw_rows, coalesce(f.n, 0) AS feature_rows
    FROM (SELECT review_id, count(*) AS n FROM in_raw GROUP BY review_id) AS r
    FULL JOIN (SELECT review_id, count(*) AS n FROM in_features GROUP BY review_id) AS f USING (review_id)
), judged AS (
    SELECT review_id,
           CASE WHEN feature_rows = 0 THEN 'raw_only' WHEN raw_rows = 0 THEN 'features_only'
                WHEN review_id IN (SELECT review_id FROM one_sided) THEN 'content_differs'
                WHEN raw_rows <> feature_rows THEN 'count_differs' END AS status,
           raw_rows, feature_rows
    FROM counts
)
SELECT * FROM judged WHERE status IS NOT NULL
