WITH binned AS (
    SELECT date_trunc('week', processed_at AT TIME ZONE 'UTC')::DATE AS week_start,
           unnest(['rating', 'review_length', 'sentiment_bias']) AS feature, unnest([6, 11, 4]) AS bins,
           unnest([CASE WHEN rating BETWEEN 1 AND 5 THEN rating ELSE 0 END,
                   CASE WHEN review_length >= 0 THEN least(review_length // 50, 9) ELSE 10 END,
                   coalesce(list_position(['negative', 'positive', 'neutral'], sentiment_bias), 0)]) AS own_bin
    FROM reviews_for_ml WHERE processed_at IS NOT NULL
), counts AS (
    SELECT week_start, feature, bins, bin, count(*) AS week_rows, count(*) FILTER (own_bin = bin) AS in_bin
    FROM (SELECT *, unnest(range(bins)) AS bin FROM binned) GROUP BY ALL
), shares AS (
    SELECT w.week_start, w.feature, w.week_rows, sum(e.week_rows)::BIGINT AS earlier_rows,
           (w.in_bin + 5e-1) / (w.week_rows + 5e-1 * w.bins) AS a,
           (sum(e.in_bin) + 5e-1) / (sum(e.week_rows) + 5e-1 * w.bins) AS b
    FROM counts AS w JOIN counts AS e ON e.feature = w.feature AND e.bin = w.bin AND e.week_start < w.week_start
    GROUP BY w.week_start, w.feature, w.bins, w.bin, w.week_rows, w.in_bin
)
SELECT week_start, feature, week_rows, earlier_rows, sum((a - b) * ln(a / b)) AS psi FROM shares GROUP BY ALL
