-- Every message of the topic with its envelope, bytes unchanged.
SELECT topic, "partition", "offset", key, value, "timestamp" FROM feed_messages
