SELECT partition_id, lag(msg_offset) OVER in_order + 1 AS first_lost, msg_offset - 1 AS last_lost,
       msg_offset - lag(msg_offset) OVER in_order - 1 AS lost_count,
       lag(received_at) OVER in_order AS before_at, received_at AS after_at
FROM review_messages
WINDOW in_order AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY lost_count > 0
