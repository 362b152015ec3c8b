-- Every row of `messages` with its fields, and the reason, if any, for which each path refuses it.
WITH texts AS (
    SELECT *, try(decode(value)) AS text FROM messages
), objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS body FROM texts
), fields AS (
    SELECT *, json_keys(body) AS keys, body ->> 'rating' AS rating_text, body ->> 'timestamp' AS time_text FROM objects
), typed AS (
    SELECT partition_id, msg_offset, received_at, value, body, keys, rating_text, time_text,
           body ->> 'review_id' AS review_id,
           body ->> 'username' AS username,
           body ->> 'product' AS product,
           body ->> 'category' AS category,
           body ->> 'location' AS location,
           body ->> 'review_text' AS review_text,
           body ->> 'sentiment_bias' AS sentiment_bias,
           length(body ->> 'review_text') AS review_length,
           CASE WHEN json_type(body, 'rating') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(rating_text AS INTEGER)::BIGINT END AS rating,
           CASE WHEN regexp_full_match(rating_text, '[+-]?\d+') THEN try_cast(rating_text AS BIGINT) END AS raw_rating,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                THEN try_cast(time_text || 'Z' AS TIMESTAMPTZ)
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-][01]\d:[0-5]\d)')
                THEN try_cast(time_text AS TIMESTAMPTZ) END AS "timestamp",
           CASE WHEN value IS NOT NULL AND text IS NULL THEN 'invalid_utf8'
                WHEN body IS NULL THEN 'malformed_json' END AS unreadable
    FROM fields
)
SELECT *,
       coalesce(unreadable, CASE WHEN review_id IS NULL THEN 'null_review_id' END) AS features_reason,
       CASE WHEN unreadable IS NOT NULL THEN unreadable
            WHEN NOT list_has_all(keys, ['review_id', 'username', 'product', 'category', 'rating', 'review_text', 'timestamp'])
                THEN 'missing_key'
            WHEN review_id IS NULL THEN 'null_review_id'
            WHEN (rating_text IS NOT NULL AND raw_rating IS NULL) OR (time_text IS NOT NULL AND "timestamp" IS NULL)
                THEN 'bad_type' END AS raw_reason
FROM typed
