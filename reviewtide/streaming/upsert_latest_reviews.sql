WITH versions AS (
    SELECT review_id, product, rating, review_text, sentiment_bias, "timestamp", processed_at AS arrived_at
    FROM reviews_for_ml
    UNION ALL
    SELECT review_id, product, rating, review_text, sentiment_bias, "timestamp", received_at
    FROM ${decoded_messages} WHERE features_reason IS NULL
)
SELECT * FROM versions
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY "timestamp" DESC NULLS LAST, arrived_at DESC NULLS LAST, review_text DESC NULLS LAST,
             rating DESC NULLS LAST, sentiment_bias DESC NULLS LAST, product DESC NULLS LAST
) = 1
