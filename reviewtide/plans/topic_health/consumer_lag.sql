WITH positioned AS (
    SELECT *, next_offset IS NULL OR msg_offset >= next_offset AS is_pending
    FROM (SELECT *, unnest((SELECT list(DISTINCT group_id) FROM consumer_commits)) AS group_id FROM review_messages)
    LEFT JOIN ${latest_commits} USING (group_id, partition_id)
)
SELECT group_id, partition_id, next_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (is_pending) AS pending_messages, min(received_at) FILTER (is_pending) AS oldest_pending_at
FROM positioned
GROUP BY ALL
