WITH once AS (
    SELECT * FROM ${usable_scores} WHERE product IS NOT NULL AND score < 0
    QUALIFY row_number() OVER (PARTITION BY product, review_id ORDER BY score, review_text NULLS LAST) = 1
)
SELECT product, row_number() OVER (PARTITION BY product ORDER BY score, review_id) AS review_rank,
       review_id, sentiment_score, review_text
FROM once
QUALIFY review_rank <= 3
