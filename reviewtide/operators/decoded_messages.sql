-- Every message of the topic with its fields, and the reason, if any, for which each path refuses it.
WITH messages AS (SELECT * FROM review_messages)
SELECT * FROM ${judged_messages}
