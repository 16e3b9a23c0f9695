-- The distinct changes on the topic.
SELECT DISTINCT * EXCLUDE (record_offset, topic_partition, arrived_at) FROM trip_topic_records
