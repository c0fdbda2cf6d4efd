WITH messages AS (
  SELECT msg_id, topic_partition, msg_offset, broker_time, value FROM play_messages
)
SELECT * FROM messages
