-- The rows of a relation to_score, which the enclosing statement defines, as each saved model version scores them.
WITH inputs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM to_score
), feature_values AS (
    SELECT row_id, unnest(list_distinct(regexp_extract_all(lower(review_text), '\p{L}+'))) AS feature, 1e0 AS x FROM inputs
    UNION ALL SELECT row_id, '_intercept', 1e0 FROM inputs
    UNION ALL SELECT row_id, '_rating', coalesce(rating, 3) FROM inputs
    UNION ALL SELECT row_id, '_length', coalesce(review_length, 0) FROM inputs
), terms AS (
    SELECT row_id, model_version, x * weight_negative AS n, x * weight_positive AS p, x * weight_neutral AS u
    FROM feature_values JOIN model_weights USING (feature)
    UNION ALL SELECT row_id, unnest((SELECT list(DISTINCT model_version) FROM model_weights)), 0, 0, 0 FROM inputs
), logits AS (
    SELECT row_id, model_version, sum(n) AS zn, sum(p) AS zp, sum(u) AS zu, greatest(zn, zp, zu) AS top
    FROM terms GROUP BY row_id, model_version
), probabilities AS (
    SELECT row_id, model_version,
           CASE top WHEN zn THEN 'negative' WHEN zp THEN 'positive' ELSE 'neutral' END AS predicted_sentiment_bias,
           exp(zn - top) + exp(zp - top) + exp(zu - top) AS total,
           exp(zn - top) / total AS p_negative, exp(zp - top) / total AS p_positive, exp(zu - top) / total AS p_neutral
    FROM logits
)
SELECT inputs.*, model_version, dense_rank() OVER (ORDER BY model_version DESC) AS recency,
       predicted_sentiment_bias, p_negative, p_positive, p_neutral,
       CASE WHEN p_negative > 0.7 THEN 'very negative' WHEN p_negative > 0.5 THEN 'negative'
            WHEN p_positive > 0.7 THEN 'very positive' WHEN p_positive > 0.5 THEN 'positive'
            ELSE 'neutral' END AS sentiment_category,
       p_positive - p_negative AS sentiment_score,
       sentiment_bias = predicted_sentiment_bias AS sentiment_match
FROM inputs JOIN probabilities USING (row_id)
