WITH phrases AS (
    SELECT category, review_id, is_negative,
           unnest([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS phrase
    FROM (SELECT *, regexp_extract_all(lower(review_text), '\p{L}+') AS words FROM ${usable_scores})
    WHERE category IS NOT NULL
), counts AS (
    SELECT category, phrase, count(DISTINCT review_id) FILTER (is_negative) AS negative_reviews,
           count(DISTINCT review_id) AS all_reviews, negative_reviews / (all_reviews + 5) AS strength
    FROM phrases GROUP BY category, phrase HAVING negative_reviews >= 2
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY strength DESC, phrase) AS phrase_rank,
       phrase, negative_reviews, all_reviews, strength
FROM counts
QUALIFY phrase_rank <= 10
