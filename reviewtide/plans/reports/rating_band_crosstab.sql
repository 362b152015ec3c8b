SELECT rating, count(*) AS review_count,
       count(*) FILTER (sentiment_category = 'very negative') AS very_negative,
       count(*) FILTER (sentiment_category = 'negative') AS negative,
       count(*) FILTER (sentiment_category = 'neutral') AS neutral,
       count(*) FILTER (sentiment_category = 'positive') AS positive,
       count(*) FILTER (sentiment_category = 'very positive') AS very_positive,
       avg(sentiment_match::INT) AS match_rate
FROM processed_reviews
GROUP BY rating
