WITH counts AS (
    SELECT label, predicted, count(review_id) AS review_count
    FROM (SELECT label, unnest(['negative', 'positive', 'neutral']) AS predicted
          FROM (SELECT unnest(['negative', 'positive', 'neutral']) AS label))
    LEFT JOIN processed_reviews ON sentiment_bias = label AND predicted_sentiment_bias = predicted
    GROUP BY label, predicted
)
SELECT *, review_count / nullif(sum(review_count) OVER (PARTITION BY label), 0) AS share_of_label,
       review_count / nullif(sum(review_count) OVER (PARTITION BY predicted), 0) AS share_of_predicted
FROM counts
