WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, *, sentiment_bias IN ('negative', 'positive', 'neutral') AS is_training
    FROM reviews_for_ml
), row_words AS (
    SELECT row_id, is_training, unnest(list_distinct(regexp_extract_all(lower(review_text), '\p{L}+'))) AS word FROM numbered
), vocabulary AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) - 1 AS word_id
    FROM row_words WHERE is_training GROUP BY word HAVING count(*) >= 5
), encoded AS (
    SELECT row_id, list(word_id ORDER BY word_id) AS word_ids FROM row_words JOIN vocabulary USING (word) GROUP BY row_id
)
SELECT review_id, coalesce(word_ids, []) AS word_ids,
       coalesce((rating - avg(rating) FILTER (is_training) OVER ())
                / nullif(stddev_pop(rating) FILTER (is_training) OVER (), 0), 0) AS rating_z,
       coalesce((review_length - avg(review_length) FILTER (is_training) OVER ())
                / nullif(stddev_pop(review_length) FILTER (is_training) OVER (), 0), 0) AS length_z
FROM numbered LEFT JOIN encoded USING (row_id)
