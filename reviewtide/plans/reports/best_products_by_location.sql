WITH usable AS (
    SELECT *, avg(score) OVER (PARTITION BY location) AS place_mean
    FROM ${usable_scores} WHERE location IS NOT NULL AND product IS NOT NULL AND score IS NOT NULL
), products AS (
    SELECT location, product, count(*) AS review_count, avg(score) AS mean_score,
           (sum(score) + 10 * max(place_mean)) / (count(*) + 10) AS damped_score
    FROM usable GROUP BY location, product
)
SELECT location, row_number() OVER (PARTITION BY location ORDER BY round(damped_score, 9) DESC, product) AS product_rank,
       product, review_count, mean_score, damped_score
FROM products
QUALIFY product_rank <= 3
