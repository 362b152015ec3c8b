-- The rank-sum form, in which equal probabilities share their mean rank.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY label ORDER BY prob) + (count(*) OVER (PARTITION BY label, prob) - 1) / 2 AS mean_rank
    FROM ${probability_cases}
)
SELECT label, count(*) FILTER (is_hit) AS hit_count, count(*) FILTER (NOT is_hit) AS miss_count,
       (sum(mean_rank) FILTER (is_hit) - hit_count * (hit_count + 1) / 2) / nullif(hit_count * miss_count, 0) AS auc
FROM (SELECT unnest(['negative', 'positive', 'neutral']) AS label) LEFT JOIN ranked USING (label)
GROUP BY label
