"""Readers: parquet tables, topic records (Kafka schema), text lines."""
