"""Readers and writers for tables, text files, Kafka topics and tables updated in place."""
