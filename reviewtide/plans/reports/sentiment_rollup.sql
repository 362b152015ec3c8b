SELECT (3 - grouping(category) - grouping(location) - grouping(product))::BIGINT AS depth, category, location, product,
       count(*) AS review_count, count(*) FILTER (is_negative) AS negative_count,
       avg(score) AS mean_score, avg(stars) AS mean_rating, avg(sentiment_match::INT) AS match_rate
FROM ${usable_scores}
GROUP BY ROLLUP (category, location, product)
