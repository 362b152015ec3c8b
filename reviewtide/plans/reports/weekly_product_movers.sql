WITH weeks AS (
    SELECT product, date_trunc('week', utc_time)::DATE AS week_start, count(*) AS review_count, avg(score) AS mean_score
    FROM ${usable_scores} WHERE product IS NOT NULL AND utc_time IS NOT NULL AND score IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 3
), moves AS (
    SELECT w.*, p.mean_score AS previous_mean, w.mean_score - p.mean_score AS score_change, round(score_change, 9) AS change,
           CASE WHEN change > 0 THEN 'up' ELSE 'down' END AS direction
    FROM weeks AS w JOIN weeks AS p ON p.product = w.product AND p.week_start = w.week_start - 7
)
SELECT week_start, direction,
       row_number() OVER (PARTITION BY week_start, direction ORDER BY abs(change) DESC, product) AS mover_rank,
       product, review_count, mean_score, previous_mean, score_change
FROM moves
WHERE change <> 0
QUALIFY mover_rank <= 5
