WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, review_id, review_text FROM reviews_for_ml
), pulls AS (
    SELECT row_id, feature, weight_positive - weight_negative AS pull
    FROM (SELECT row_id, unnest(list_distinct(regexp_extract_all(lower(review_text), '\p{L}+'))) AS feature FROM numbered)
    JOIN model_weights USING (feature)
    WHERE model_version = (SELECT max(model_version) FROM model_weights)
)
SELECT review_id, count(pull) AS known_words, coalesce(sum(pull), 0) AS text_pull,
       coalesce((list(feature ORDER BY pull DESC, feature) FILTER (pull > 0))[:3], []) AS positive_words,
       coalesce((list(feature ORDER BY pull, feature) FILTER (pull < 0))[:3], []) AS negative_words
FROM numbered LEFT JOIN pulls USING (row_id)
GROUP BY row_id, review_id
