WITH objects AS (
    SELECT (received_at AT TIME ZONE 'UTC')::DATE AS received_date, count(*) OVER (PARTITION BY received_date) AS messages,
           body, keys,
           ['review_id', 'username', 'product', 'category', 'location', 'rating', 'review_text', 'sentiment_bias',
            'timestamp'] AS declared_keys
    FROM ${decoded_messages} WHERE body IS NOT NULL
), fields AS (
    SELECT *, unnest(list_distinct(keys || declared_keys)) AS field FROM objects
), typed AS (
    SELECT *, json_type(body, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS kind FROM fields
)
SELECT received_date, field,
       CASE WHEN kind IS NULL THEN 'absent' WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT') THEN 'integer' WHEN kind = 'DOUBLE' THEN 'number'
            ELSE lower(kind) END AS json_type,
       list_contains(declared_keys, field) AS declared, count(*) AS message_count, count(*) / max(messages) AS share
FROM typed
GROUP BY ALL
