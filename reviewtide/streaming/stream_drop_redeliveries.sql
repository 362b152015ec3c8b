SELECT DISTINCT review_id, value FROM ${decoded_messages} WHERE features_reason IS NULL
