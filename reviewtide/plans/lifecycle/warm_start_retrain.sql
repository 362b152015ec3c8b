WITH RECURSIVE examples AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, count(*) OVER () AS n, * FROM ${export_training_set}
), feature_values AS MATERIALIZED (
    SELECT row_id, unnest(list_distinct(regexp_extract_all(lower(review_text), '\p{L}+'))) AS feature, 1e0 AS x FROM examples
    UNION ALL SELECT row_id, '_intercept', 1e0 FROM examples
    UNION ALL SELECT row_id, '_rating', coalesce(rating, 3) FROM examples
    UNION ALL SELECT row_id, '_length', coalesce(review_length, 0) FROM examples
), steps (step, feature, model_version, wn, wp, wu) AS (
    SELECT 0, feature, model_version, weight_negative, weight_positive, weight_neutral
    FROM model_weights WHERE model_version = (SELECT max(model_version) FROM model_weights)
    UNION ALL (
        WITH logits AS (
            SELECT row_id, sum(x * wn) AS zn, sum(x * wp) AS zp, sum(x * wu) AS zu, greatest(zn, zp, zu) AS top
            FROM feature_values JOIN steps USING (feature) GROUP BY row_id
        ), errors AS (
            SELECT row_id, n, exp(zn - top) + exp(zp - top) + exp(zu - top) AS total,
                   exp(zn - top) / total - (sentiment_bias = 'negative')::INT AS en,
                   exp(zp - top) / total - (sentiment_bias = 'positive')::INT AS ep,
                   exp(zu - top) / total - (sentiment_bias = 'neutral')::INT AS eu
            FROM logits JOIN examples USING (row_id)
        ), gradient AS (
            SELECT feature, sum(en / n) AS gn, sum(ep / n) AS gp, sum(eu / n) AS gu
            FROM feature_values JOIN errors USING (row_id) WHERE feature NOT IN ('_rating', '_length') GROUP BY feature
        )
        SELECT step + 1, feature, model_version,
               wn - 0.5 * coalesce(gn, 0), wp - 0.5 * coalesce(gp, 0), wu - 0.5 * coalesce(gu, 0)
        FROM steps LEFT JOIN gradient USING (feature) WHERE step < 20
    )
)
SELECT feature, model_version + 1 AS model_version, wn AS weight_negative, wp AS weight_positive, wu AS weight_neutral
FROM steps WHERE step = 20
