SELECT product, count(*) AS row_count, count(DISTINCT review_id) AS review_count, count(DISTINCT username) AS reviewer_count,
       avg(stars) AS mean_rating, median(score) AS median_score, avg(is_negative::INT) AS negative_share,
       first(location ORDER BY at_location DESC, location) FILTER (location IS NOT NULL) AS main_location,
       min("timestamp") AS first_review_at, max("timestamp") AS last_review_at
FROM (SELECT *, count(*) OVER (PARTITION BY product, location) AS at_location FROM ${usable_scores})
WHERE product IS NOT NULL
GROUP BY product
