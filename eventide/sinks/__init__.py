"""Sinks: message topics (Kafka or Parquet log), CSV archives, the document store, the console."""
