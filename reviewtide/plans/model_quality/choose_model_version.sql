WITH to_score AS ${export_training_set}, results AS (
    SELECT model_version, count(*) AS labelled_rows, avg(sentiment_match::INT) AS accuracy,
           avg(-ln(greatest(1e-15, CASE sentiment_bias WHEN 'negative' THEN p_negative WHEN 'positive' THEN p_positive
                                                       ELSE p_neutral END))) AS log_loss
    FROM ${scores_by_version}
    GROUP BY model_version
)
SELECT *, row_number() OVER (ORDER BY round(log_loss, 9), model_version DESC) = 1 AS chosen FROM results
