"""Sources of the listing feed: the topic (a Kafka topic, or its parquet
export read as a table or as a file stream), the legacy JSON Lines archive,
consumer-group commits and the city reference table."""
