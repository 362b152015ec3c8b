WITH margins AS (
    SELECT (predicted_at AT TIME ZONE 'UTC')::DATE AS predicted_date, review_id,
           min(round(descending[1] - descending[2], 6)) AS margin
    FROM (SELECT *, list_reverse_sort([entry.prob FOR entry IN probs IF isfinite(entry.prob)]) AS descending
          FROM review_predictions)
    WHERE predicted_at IS NOT NULL AND len(descending) >= 2
    GROUP BY ALL
)
SELECT predicted_date, row_number() OVER (PARTITION BY predicted_date ORDER BY margin, review_id) AS check_rank,
       review_id, margin
FROM margins
QUALIFY check_rank <= 20
