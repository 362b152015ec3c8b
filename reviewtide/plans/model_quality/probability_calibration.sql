SELECT label, least(floor(10 * prob), 9)::BIGINT AS prob_bin, count(*) AS case_count, avg(prob) AS mean_prob,
       avg(is_hit::INT) AS hit_rate, avg((is_hit::INT - prob) ** 2) AS brier
FROM ${probability_cases}
GROUP BY label, prob_bin
