-- Every message read once by the subscription, bytes unchanged.
SELECT topic, "partition", "offset", key, value, "timestamp" FROM feed_messages
