SELECT day_of_week, hour_of_day, count(utc_time) AS review_count, avg(score) AS mean_score,
       avg(is_negative::INT) AS negative_share
FROM (SELECT range // 24 + 1 AS day_of_week, range % 24 AS hour_of_day FROM range(168))
LEFT JOIN ${usable_scores} ON dayofweek(utc_time) + 1 = day_of_week AND hour(utc_time) = hour_of_day
GROUP BY day_of_week, hour_of_day
