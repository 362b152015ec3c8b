WITH messages AS (
    SELECT DISTINCT partition_id, msg_offset, received_at, value FROM rejected_messages
), verdicts AS (
    SELECT target, partition_id, msg_offset, review_id,
           CASE target WHEN 'raw' THEN raw_reason ELSE features_reason END AS reject_reason,
           CASE target WHEN 'raw' THEN raw_rating ELSE rating END AS rating
    FROM (SELECT DISTINCT target, partition_id, msg_offset FROM rejected_messages WHERE target IN ('raw', 'features'))
    JOIN ${judged_messages} USING (partition_id, msg_offset)
)
SELECT DISTINCT target, partition_id, msg_offset, reject_reason IS NULL AS stored, reject_reason,
       CASE WHEN stored THEN review_id END AS review_id,
       CASE WHEN stored THEN rating END AS rating
FROM verdicts
