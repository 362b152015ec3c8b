WITH days AS (
    SELECT product, utc_time::DATE AS review_date, count(*) AS review_count, count(*) FILTER (is_negative) AS negative_count
    FROM ${usable_scores} WHERE product IS NOT NULL AND utc_time IS NOT NULL GROUP BY ALL
), expected AS (
    SELECT d.*, (coalesce(sum(e.negative_count), 0) + 1) / (coalesce(sum(e.review_count), 0) + 2) AS expected_share
    FROM days AS d
    LEFT JOIN days AS e ON e.product = d.product AND e.review_date BETWEEN d.review_date - 14 AND d.review_date - 1
    GROUP BY ALL
)
SELECT *, (negative_count - review_count * expected_share) / sqrt(review_count * expected_share * (1 - expected_share)) AS z_score
FROM expected
WHERE negative_count >= 3 AND z_score > 2.326
