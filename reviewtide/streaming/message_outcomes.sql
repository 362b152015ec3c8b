-- Each message once per target, with the reason if that target refuses it.
SELECT unnest(['raw', 'features']) AS target, partition_id, msg_offset,
       unnest([raw_reason, features_reason]) AS reject_reason, value
FROM ${decoded_messages}
