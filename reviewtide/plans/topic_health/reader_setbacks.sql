SELECT group_id, partition_id, committed_at AS set_back_at,
       lag(next_offset) OVER (PARTITION BY group_id, partition_id ORDER BY committed_at) AS from_offset,
       next_offset AS to_offset, from_offset - to_offset AS offsets_back
FROM (SELECT group_id, partition_id, committed_at, min(next_offset) AS next_offset FROM consumer_commits GROUP BY ALL)
QUALIFY to_offset < from_offset
