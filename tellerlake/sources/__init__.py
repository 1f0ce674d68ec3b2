"""Readers and writers for storage, message brokers and databases."""
