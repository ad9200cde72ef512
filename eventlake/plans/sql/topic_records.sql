-- One row per topic record; rows sharing (topic, partition, offset) are copies.
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", timestamp_type FROM avro_envelopes
