"""Sources: message topics (Kafka or a Parquet log), landed line files, tables."""
