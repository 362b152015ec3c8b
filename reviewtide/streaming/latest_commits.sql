-- Each reader group's position in each partition.
SELECT group_id, partition_id, next_offset
FROM consumer_commits
QUALIFY row_number() OVER (PARTITION BY group_id, partition_id ORDER BY committed_at DESC, next_offset) = 1
