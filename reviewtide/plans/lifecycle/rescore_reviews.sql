WITH to_score AS (SELECT * FROM reviews_for_ml)
SELECT * EXCLUDE (row_id, model_version, recency) FROM ${scores_by_version} WHERE recency = 1
