SELECT DISTINCT kafka_topic, kafka_partition, kafka_offset, kafka_key, kafka_value, kafka_timestamp
FROM broker_messages
