WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT partition_id, msg_offset, received_at, row_number() OVER (PARTITION BY partition_id ORDER BY msg_offset) AS n
    FROM review_messages
), buffers (partition_id, n, batch_no, held, last_flush, flushes) AS (
    SELECT partition_id, n, 1::BIGINT, 1, received_at, false FROM numbered WHERE n = 1
    UNION ALL
    SELECT partition_id, n, batch_no, held, CASE WHEN flushes THEN received_at ELSE last_flush END, flushes
    FROM (
        SELECT m.partition_id, m.n, m.received_at, b.last_flush, b.batch_no + b.flushes::INT AS batch_no,
               CASE WHEN b.flushes THEN 1 ELSE b.held + 1 END AS held,
               (NOT b.flushes AND b.held = 9) OR epoch_us(m.received_at) - epoch_us(b.last_flush) > 60000000 AS flushes
        FROM buffers AS b JOIN numbered AS m ON m.partition_id = b.partition_id AND m.n = b.n + 1
    )
)
SELECT partition_id, batch_no, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS next_offset, count(*) AS message_count,
       CASE WHEN NOT bool_or(flushes) THEN 'open' WHEN count(*) = 10 THEN 'size' ELSE 'age' END AS reason,
       max(received_at) FILTER (flushes) AS flushed_at
FROM buffers JOIN numbered USING (partition_id, n)
GROUP BY partition_id, batch_no
