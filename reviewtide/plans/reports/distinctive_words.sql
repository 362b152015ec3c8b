WITH labelled AS (
    SELECT sentiment_bias AS label, review_text,
           count(*) OVER (PARTITION BY label) AS own_total, count(*) OVER () - own_total AS other_total
    FROM reviews_for_ml WHERE sentiment_bias IN ('negative', 'positive', 'neutral')
), counts AS (
    SELECT label, word, own_total, other_total, count(*) AS label_rows,
           (sum(count(*)) OVER (PARTITION BY word) - count(*))::BIGINT AS other_rows
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(lower(review_text), '\p{L}+'))) AS word FROM labelled)
    GROUP BY label, word, own_total, other_total
), odds AS (
    SELECT *, ln((label_rows + 5e-1) / (own_total - label_rows + 5e-1))
              - ln((other_rows + 5e-1) / (other_total - other_rows + 5e-1)) AS log_odds
    FROM counts WHERE label_rows >= 5
)
SELECT label, row_number() OVER (PARTITION BY label ORDER BY log_odds DESC, word) AS word_rank,
       word, label_rows, other_rows, log_odds
FROM odds
QUALIFY word_rank <= 25
