SELECT m.partition_id, msg_offset, raw_reason IS NULL AS stored, CASE WHEN raw_reason IS NULL THEN review_id END AS review_id
FROM ${decoded_messages} AS m
LEFT JOIN ${latest_commits} AS c ON c.partition_id = m.partition_id AND c.group_id = 'raw_archive'
WHERE next_offset IS NULL OR msg_offset >= next_offset
