SELECT to_timestamp(epoch_us(received_at) // 20000000 * 20) AS batch_start, count(*) AS message_count,
       count(*) - count(features_reason) AS accepted_count, sum(coalesce(octet_length(value), 0))::BIGINT AS payload_bytes
FROM ${decoded_messages}
WHERE received_at >= TIMESTAMPTZ '2024-01-28 00:00:00Z'
GROUP BY batch_start
