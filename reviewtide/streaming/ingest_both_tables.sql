SELECT target, partition_id, count(*) - count(reject_reason) AS stored_rows, count(reject_reason) AS rejected_rows,
       max(msg_offset) AS last_offset
FROM ${message_outcomes}
GROUP BY target, partition_id
