WITH cells AS (
    SELECT category, sentiment_category AS own_band,
           unnest(['very negative', 'negative', 'neutral', 'positive', 'very positive']) AS band
    FROM processed_reviews
    WHERE sentiment_category IN ('very negative', 'negative', 'neutral', 'positive', 'very positive')
), counts AS (
    SELECT category, band, count(*) FILTER (own_band = band) AS review_count FROM cells GROUP BY category, band
)
SELECT category, band AS sentiment_category, review_count,
       review_count / sum(review_count) OVER (PARTITION BY category) AS share,
       sum(review_count) OVER (PARTITION BY band) / sum(review_count) OVER () AS overall_share
FROM counts
