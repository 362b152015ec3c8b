-- Odd steps hold the product effects, and even steps the user effects.
WITH RECURSIVE ratings AS MATERIALIZED (
    SELECT product, username, rating, avg(rating) OVER () AS m
    FROM reviews_for_ml WHERE product IS NOT NULL AND username IS NOT NULL AND rating BETWEEN 1 AND 5
), effects (step, name, effect) AS (
    SELECT DISTINCT 0, username, 0e0 FROM ratings
    UNION ALL
    SELECT step + 1, CASE WHEN step % 2 = 0 THEN product ELSE username END, sum(rating - m - effect) / (count(*) + 5)
    FROM effects
    JOIN (SELECT *, unnest([0, 1]) AS parity, unnest([username, product]) AS known FROM ratings)
        ON parity = step % 2 AND known = name
    WHERE step < 19
    GROUP BY 1, 2
)
SELECT product, count(*) AS rating_count, avg(rating) AS mean_rating, max(m + effect) AS adjusted_rating
FROM ratings JOIN effects ON name = product AND step = 19
GROUP BY product
