WITH counts AS (
    SELECT week_start, word, count(*) AS n,
           word NOT IN (SELECT feature FROM model_weights
                        WHERE model_version = (SELECT max(model_version) FROM model_weights)) AS is_unknown
    FROM (SELECT date_trunc('week', processed_at AT TIME ZONE 'UTC')::DATE AS week_start,
                 unnest(regexp_extract_all(lower(review_text), '\p{L}+')) AS word
          FROM reviews_for_ml WHERE processed_at IS NOT NULL)
    GROUP BY week_start, word
)
SELECT week_start, sum(n)::BIGINT AS word_count, coalesce(sum(n) FILTER (is_unknown), 0)::BIGINT AS unknown_count,
       unknown_count / word_count AS unknown_share, count(*) FILTER (is_unknown) AS distinct_unknown,
       coalesce((list(word ORDER BY n DESC, word) FILTER (is_unknown))[:5], []) AS top_unknown
FROM counts
GROUP BY week_start
