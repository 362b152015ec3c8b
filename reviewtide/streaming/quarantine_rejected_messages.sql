SELECT * FROM ${message_outcomes} WHERE reject_reason IS NOT NULL
