WITH dated AS (
    SELECT category, utc_time::DATE AS written_on, score FROM ${usable_scores} WHERE utc_time IS NOT NULL AND score IS NOT NULL
), calendar AS (
    SELECT category, unnest(generate_series(min(written_on), max(written_on), INTERVAL 1 DAY))::DATE AS review_date
    FROM dated GROUP BY category
)
SELECT c.category, review_date,
       count(score) FILTER (written_on = review_date) AS review_count, avg(score) FILTER (written_on = review_date) AS mean_score,
       count(score) AS count_7d, avg(score) AS mean_score_7d
FROM calendar AS c
LEFT JOIN dated AS d ON d.category IS NOT DISTINCT FROM c.category AND written_on BETWEEN review_date - 6 AND review_date
GROUP BY c.category, review_date
