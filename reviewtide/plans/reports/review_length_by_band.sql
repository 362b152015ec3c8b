SELECT sentiment_category, least(review_length // 50 * 50, 500) AS length_from, count(*) AS review_count,
       sum(count(*)) OVER (PARTITION BY sentiment_category ORDER BY length_from)
           / sum(count(*)) OVER (PARTITION BY sentiment_category) AS cumulative_share,
       avg(sentiment_match::INT) AS match_rate
FROM processed_reviews
WHERE review_length >= 0
GROUP BY sentiment_category, length_from
